"""Business and audit reports.

Date-relative reports take an as-of date and never read the system clock. They have no upper date
bound, so later rows are included too. Every ranking ends in tie-breaker columns that make it
deterministic. Summary reports are sorted; per-user and per-session reports are not.
"""
