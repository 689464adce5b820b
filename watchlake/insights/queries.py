"""Entry points that run the analyses on a directory of input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from watchlake.audit.entities import USERS
from watchlake.audit.feeds import recorded_history
from watchlake.defaults import AS_OF
from watchlake.insights import (
    accounts,
    concurrency,
    engagement,
    genres,
    retention,
    sketches,
)
from watchlake.layers import Layer
from watchlake.model import Model


def rolling_active_users(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute exact daily, 7-day and 30-day active users."""
    return engagement.rolling_active_users(
        Model(spark, input_dir)["streaming_sessions"]
    )


def watch_time_by_plan_at_playback(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute monthly watch time by the user's plan at playback time."""
    model = Model(spark, input_dir)
    changes = USERS.with_typed_images(recorded_history(model, USERS))
    return engagement.watch_time_by_plan(
        model["streaming_sessions"], model["users"], changes
    )


def subscriber_churn_and_revenue(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute monthly subscriber additions, plan switches, churn and revenue for each plan."""
    return retention.churn_and_revenue(Model(spark, input_dir)["subscriptions"], as_of)


def cohort_retention(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the share of each monthly registration cohort that is active in each later month."""
    model = Model(spark, input_dir)
    return retention.cohort_retention(model["users"], model["streaming_sessions"])


def peak_concurrent_sessions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each day's peak number of concurrent sessions and when it was reached."""
    return concurrency.peak_concurrent_sessions(
        Model(spark, input_dir)["streaming_sessions"]
    )


def top_genres_by_country(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the three most viewed genres in each country."""
    model = Model(spark, input_dir)
    return genres.top_genres_by_country(
        model["viewings"], model["users"], model["content_genres"]
    )


def genre_tree_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each genre's full path and the content, view and viewer counts of its subtree."""
    model = Model(spark, input_dir)
    return genres.genre_tree_rollup(
        model["genre_tree"], model["content_genres"], model["viewings"]
    )


def linked_account_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each registration to a group transitively linked by shared account ids or emails."""
    return accounts.group_linked_accounts(Model(spark, input_dir)["user_registrations"])
