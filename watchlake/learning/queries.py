"""Entry points that train the models on input tables up to a cutoff and persist the predictions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from watchlake.defaults import CUTOFF_DATE
from watchlake.layers import Layer
from watchlake.learning.clicks import ClickModel, build_click_examples
from watchlake.learning.recommendations import recommend
from watchlake.model import Model


def learn_ad_click_probability(
    spark: SparkSession, input_dir: str, cutoff: date = CUTOFF_DATE
) -> DataFrame:
    """Train on impressions before the cutoff and score those at or after it."""
    model = Model(spark, input_dir)
    examples = build_click_examples(
        model["raw_ad_impressions"], model["ads"], model["users"], model["content"]
    )
    click_model = ClickModel.fit(
        examples.filter(f"impression_ts < TIMESTAMP '{cutoff}'")
    )
    scores = click_model.score(
        examples.filter(f"impression_ts >= TIMESTAMP '{cutoff}'")
    )
    return _stored(scores, "click_probabilities")


def learn_content_recommendations(
    spark: SparkSession, input_dir: str, cutoff: date = CUTOFF_DATE
) -> DataFrame:
    """Recommend ten unplayed content items to each user, based on sessions before the cutoff."""
    model = Model(spark, input_dir)
    recommendations = recommend(
        model["streaming_sessions"], model["content_genres"], before=cutoff
    )
    return _stored(recommendations, "recommendations")


def _stored(df: DataFrame, table_name: str) -> DataFrame:
    table = Layer.scratch(df.sparkSession, "learning")[table_name]
    table.replace(df)
    return table.read()
