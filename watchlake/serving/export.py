"""Export warehouse datasets as plain Parquet files for external tools."""

from __future__ import annotations

from pyspark.sql import DataFrame

from watchlake.model import AGGREGATES, GOLD, VIEWS, Model
from watchlake.sources.plain_files import save_plain_parquet

# Analysts may read the star schema, views and aggregates; applications may read only the views.
AUDIENCES = {"bi": (*GOLD, *VIEWS, *AGGREGATES), "api": tuple(VIEWS)}


def export(model: Model, audience: str, output_dir: str) -> dict[str, DataFrame]:
    """Write an audience's datasets to `<output_dir>/<audience>/<name>` and read them back.

    The model pins one version of every table, so the datasets form a consistent snapshot. Grant
    each audience access to its own directory only.
    """
    if audience not in AUDIENCES:
        raise ValueError(f"The audience must be one of {', '.join(AUDIENCES)}")
    datasets = {f"{audience}/{name}": model[name] for name in AUDIENCES[audience]}
    return dict(
        zip(
            AUDIENCES[audience],
            save_plain_parquet(model.spark, output_dir, datasets).values(),
        )
    )
