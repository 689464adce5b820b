"""Bloom-style bitmap prefilters that identify rows with no join match without shuffling them.

A slot is an integer shared by matching rows, such as a hash of the join key. One side's slots are
recorded in a fixed-size bitmap, which is safe to broadcast. There are no false negatives, but false
positives increase as the bitmap fills, so the exact join is still required.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchlake.operators.frames import exprs

# Maximum bitmap size in 64-bit words, stored one per row.
SIEVE_WORDS = 2**18

_SLOTS_PER_DAY = 2**15


def day_slot(time_col: str, *key: str) -> str:
    """Build SQL for a (day, key) slot. A high-volume day saturates only its own bitmap range."""
    key_offset = f"pmod(xxhash64({', '.join(key)}), {_SLOTS_PER_DAY})"
    return f"unix_date(date({time_col})) * {_SLOTS_PER_DAY}L + {key_offset}"


def with_bitmap_match(
    rows: DataFrame, slot: str, slots: DataFrame, flag_col: str
) -> DataFrame:
    """Add `flag_col`, false only if the row's `slot` (SQL) is not in the single-column `slots`."""

    def word_index_sql(slot_sql: str) -> str:
        return f"pmod(shiftright({slot_sql}, 6), {SIEVE_WORDS})"

    def bit_mask_sql(slot_sql: str) -> str:
        return f"shiftleft(1L, int(({slot_sql}) & 63))"

    bitmap = (
        slots.toDF("slot")
        .groupBy(*exprs(f"{word_index_sql('slot')} AS _word"))
        .agg(*exprs(f"bit_or({bit_mask_sql('slot')}) AS _bits"))
    )
    joined_df = rows.join(
        F.broadcast(bitmap), F.expr(f"_word = {word_index_sql(slot)}"), "left"
    )
    return joined_df.selectExpr(
        *rows.columns, f"nvl(_bits & {bit_mask_sql(slot)}, 0) != 0 AS {flag_col}"
    )


def sift(rows: DataFrame, slot: str, slots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches of `slot` (SQL) in `slots`."""
    flagged_df = with_bitmap_match(rows, slot, slots, "_passes")
    return flagged_df.filter("_passes").drop("_passes"), flagged_df.filter(
        "NOT _passes"
    ).drop("_passes")
