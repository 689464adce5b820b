"""Joining moments to the intervals that cover them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from watchlake.operators.frames import optimizer_barrier, with_reusable_shuffle

# Per class of interval, the seconds that its longest lasts and the width of its buckets in seconds.
# Longer intervals, and those without an end, form a last class in which all time is one bucket.
LENGTH_CLASSES = ((120, 60), (4 * 86400, 6 * 3600))


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    key: Sequence[str],
    *,
    at: str,
    start: str,
    end: str,
    how: str = "left",
    classes: Sequence[tuple[int, int]] = LENGTH_CLASSES,
) -> DataFrame:
    """Pair each point with every interval of its key that has `start <= at <= end`.

    An interval without an end never closes. `how` is 'left' or 'inner'. Each side is computed once.

    A join on the key alone would compare all points of a hot key with all its intervals. Here time
    is cut into buckets that join the key, with a width that suits each interval's length. A point
    looks into its bucket of every class, so a fair share of the intervals that it meets cover it.
    """

    def buckets(moment: str) -> str:
        return f"array({', '.join(f'unix_seconds({moment}) div {w}' for _, w in classes)}, 0L)"

    length = f"unix_seconds({end}) - unix_seconds({start})"
    fits = " ".join(
        f"WHEN {length} <= {most} THEN {n}" for n, (most, _) in enumerate(classes)
    )
    reached = f"sequence({buckets(start)}[_class], {buckets(end)}[_class])"
    placed = (
        intervals.filter(f"{start} <= coalesce({end}, {start})")
        .selectExpr("*", f"CASE {fits} ELSE {len(classes)} END AS _class")
        .selectExpr("*", f"explode({reached}) AS _bucket")
    )

    def matches(some_points: DataFrame) -> DataFrame:
        return (
            some_points.selectExpr(
                "*", f"explode(sequence(0, {len(classes)})) AS _class"
            )
            .join(placed, [*key, "_class"])
            # This becomes a join key, without being a column that every point has to carry.
            .filter(f"_bucket = {buckets(at)}[_class]")
            .filter(f"{start} <= {at} AND ({end} IS NULL OR {at} <= {end})")
        )

    if how == "inner":
        joined = matches(points)
    else:
        place = [*key, at]
        points = with_reusable_shuffle(points, by=place)
        found = matches(optimizer_barrier(points.select(place).distinct(), place))
        joined = optimizer_barrier(points.join(found, place, how), place)
    return joined.select(
        *points.columns, *(name for name in intervals.columns if name not in key)
    )
