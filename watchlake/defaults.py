"""Default dates for the predefined queries, fixed so that results are reproducible."""

from datetime import date

# The date that reports treat as "today".
AS_OF = date(2024, 9, 30)

# Splits the history: earlier data is the first batch of replayed loads and the model training set.
CUTOFF_DATE = date(2024, 9, 1)

# The inclusive date range to which a replayed load extends the date dimension.
EXTENDED_CALENDAR_RANGE = (date(2023, 1, 1), date(2031, 12, 31))
