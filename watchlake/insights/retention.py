"""Retention metrics: monthly subscriber churn and new-user cohort retention."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from watchlake.functions.numbers import percent, rounded_ratio
from watchlake.functions.text import is_one_of
from watchlake.operators.frames import exprs
from watchlake.silver.accounts import plan_price
from watchlake.silver.playback import SESSION_MONTH

# Payment statuses that mark a subscription period as paid.
PAID_STATUSES = ("active", "expired")


def churn_and_revenue(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Compute subscriber additions, switches, churn and list-price revenue by plan and month.

    Covers months up to and including that of `as_of`. A user's plan comes from the paid period
    covering the month's last day; overlaps resolve to the latest start, then the latest ingested.
    Users are first counted by month-over-month plan transition, and all metrics are derived from
    that small aggregate.
    """
    end_month = f"DATE '{as_of.replace(day=1)}'"
    current_and_next_month = (
        "stack(2, month, plan_name, NULL, add_months(month, 1), NULL, plan_name)"
    )
    transitions = (
        _get_monthly_user_plans(subscriptions, end_month)
        .selectExpr(
            "user_key", f"{current_and_next_month} AS (subscription_month, holds, held)"
        )
        .filter(f"subscription_month <= {end_month}")
        .groupBy("user_key", "subscription_month")
        .agg(*exprs("max(holds) AS holds", "max(held) AS held"))
        .groupBy("subscription_month", "holds", "held")
        .count()
    )
    conditions = {
        "opening_subscribers": "held = plan_name",
        "joined": "held IS NULL",
        "switched_in": "held != plan_name",
        "switched_out": "holds != plan_name",
        "churned": "holds IS NULL",
        "closing_subscribers": "holds = plan_name",
    }
    revenue = f"CAST(closing_subscribers * {plan_price('plan_name')} AS DECIMAL(18, 2))"
    return (
        transitions.selectExpr(
            "*", "explode(array_distinct(array(holds, held))) AS plan_name"
        )
        .filter("plan_name IS NOT NULL")
        .groupBy("subscription_month", "plan_name")
        .agg(
            *exprs(
                *(
                    f"sum(IF({cond}, count, 0)) AS {name}"
                    for name, cond in conditions.items()
                )
            )
        )
        .selectExpr(
            "*",
            f"{rounded_ratio('100 * churned', 'opening_subscribers', precision=5)} AS churn_pct",
            f"{revenue} AS recurring_revenue",
        )
    )


def _get_monthly_user_plans(subscriptions: DataFrame, end_month: str) -> DataFrame:
    last_covered_month = (
        f"least(add_months(trunc(date_add(end_date, 1), 'month'), -1), {end_month})"
    )
    return (
        subscriptions.filter(is_one_of("payment_status", PAID_STATUSES))
        .selectExpr(
            "*", "trunc(start_date, 'month') AS since", f"{last_covered_month} AS until"
        )
        .filter("since <= until")
        .selectExpr("*", "explode(sequence(since, until, INTERVAL 1 MONTH)) AS month")
        .groupBy("user_key", "month")
        .agg(
            *exprs(
                "max_by(plan_name, struct(start_date, raw_subscription_id)) AS plan_name"
            )
        )
    )


def cohort_retention(users: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compute the share of each monthly cohort with a session in each month since registration.

    The registration month always has a row; later months with no active users are omitted.
    """
    cohorts = users.filter("registration_ts IS NOT NULL").selectExpr(
        "user_key", "trunc(date(registration_ts), 'month') AS cohort_month"
    )
    monthly_activity = (
        sessions.selectExpr("user_key", f"{SESSION_MONTH} AS activity_month")
        .distinct()
        .join(cohorts, "user_key")
        .filter("activity_month >= cohort_month")
        .selectExpr("cohort_month", "activity_month", "true AS is_active")
    )
    counts = (
        monthly_activity.union(
            cohorts.selectExpr("cohort_month", "cohort_month", "false")
        )
        .groupBy("cohort_month", "activity_month")
        .agg(
            *exprs(
                "count_if(NOT is_active) AS members",
                "count_if(is_active) AS active_users",
            )
        )
    )
    return counts.selectExpr(
        "cohort_month",
        "activity_month",
        "int(months_between(activity_month, cohort_month)) AS months_since_registration",
        "sum(members) OVER (PARTITION BY cohort_month) AS cohort_users",
        "active_users",
    ).selectExpr("*", f"{percent('active_users', 'cohort_users')} AS retention_pct")
