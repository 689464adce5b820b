"""Click probability model for ad impressions.

Click odds are the baseline odds multiplied by one factor each for the impression's context,
advertiser and ad. Factors are fitted in that order, each to the residual of the earlier ones, and
shrink towards 1 where data is sparse. An unseen ad therefore falls back to its advertiser's score,
and an unseen advertiser to the platform baseline.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from watchlake.functions.text import folded
from watchlake.operators.frames import exprs
from watchlake.operators.joins import skew_join, null_safe_join
from watchlake.scratch import materialize
from watchlake.silver.advertising import timed_impressions

FEATURE_GROUPS = (
    ("placement", "content_type", "plan_name"),
    ("advertiser",),
    ("ad_id",),
)

# Smoothing prior: each group gets enough base-rate pseudo-impressions to yield this many clicks.
PRIOR_CLICKS = 4

# Keeps probabilities strictly between 0 and 1.
_EPSILON = 1e-9


def build_click_examples(
    raw_impressions: DataFrame, ads: DataFrame, users: DataFrame, content: DataFrame
) -> DataFrame:
    """Build features and the `clicked` label for each impression with an ad and a valid timestamp.

    Ads, users and content items are deduplicated by source id, keeping the first in key order.
    """
    examples = timed_impressions(
        raw_impressions, f"{folded('ad_placement')} AS placement"
    )
    for lookup_df, join_key, order_col, feature in (
        (users, "user_id", "user_key", "plan_name"),
        (content, "content_id", "content_key", "content_type"),
        (ads, "ad_id", "advertiser", "advertiser"),
    ):
        features = lookup_df.groupBy(*exprs(f"source_{join_key} AS {join_key}")).agg(
            *exprs(f"min_by({feature}, {order_col}) AS {feature}")
        )
        examples = skew_join(examples, features, [join_key], "left")
    return examples


@dataclass(frozen=True)
class ClickModel:
    """A base click rate and one table of odds factors for each entry in `FEATURE_GROUPS`."""

    base_rate: float
    factors: tuple[DataFrame, ...]

    @classmethod
    def fit(cls, examples: DataFrame) -> ClickModel:
        """Fit on the output of `build_click_examples`, scanned once and aggregated to counts."""
        feature_cols = [name for columns in FEATURE_GROUPS for name in columns]
        agg_exprs = exprs("count(*) AS shown", "count_if(clicked) AS clicks")
        counts = materialize(
            examples.groupBy(*feature_cols).agg(*agg_exprs), "click_counts"
        )
        (base_rate,) = counts.selectExpr(
            "coalesce((sum(clicks) + 1) / (sum(shown) + 2), 0.5D)"
        ).first()

        prior_non_clicks = PRIOR_CLICKS * (1 - base_rate) / base_rate
        click_ratio = _observed_expected_ratio("clicks", "chance", PRIOR_CLICKS)
        non_click_ratio = _observed_expected_ratio(
            "shown - clicks", "1 - chance", prior_non_clicks
        )
        model = cls(base_rate, ())
        for columns in FEATURE_GROUPS:
            grouped = model._with_chance(counts).groupBy(*columns)
            factor = grouped.agg(
                *exprs(f"({click_ratio}) / ({non_click_ratio}) AS factor")
            )
            model = cls(
                base_rate, (*model.factors, materialize(factor, "click_factors"))
            )
        return model

    def score(self, examples: DataFrame) -> DataFrame:
        """Predict `click_probability` for each example. The label is passed through unused."""
        return self._with_chance(examples).selectExpr(
            "raw_impression_id",
            "ad_id",
            "clicked",
            f"least(greatest(chance, {_EPSILON}), 1 - {_EPSILON}) AS click_probability",
        )

    def _with_chance(self, df: DataFrame) -> DataFrame:
        odds = f"{self.base_rate / (1 - self.base_rate)}D"
        for index, (columns, factor) in enumerate(zip(FEATURE_GROUPS, self.factors)):
            factor_col = f"factor_{index}"
            df = null_safe_join(
                df, factor.withColumnRenamed("factor", factor_col), columns, "left"
            )
            odds += f" * coalesce({factor_col}, 1)"
        return df.selectExpr("*", f"{odds} / (1 + {odds}) AS chance")


def _observed_expected_ratio(observed: str, probability: str, prior: float) -> str:
    return f"(sum({observed}) + {prior}D) / (sum(shown * ({probability})) + {prior}D)"
