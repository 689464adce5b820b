"""Identity resolution for registrations transitively linked by shared account ids or emails."""

from __future__ import annotations

from pyspark.sql import DataFrame

from watchlake.functions.text import folded
from watchlake.operators.components import connected_components
from watchlake.operators.frames import exprs
from watchlake.operators.joins import skew_join
from watchlake.scratch import materialize


def group_linked_accounts(registrations: DataFrame) -> DataFrame:
    """Return each registration's group id, group size, and distinct account id and email counts.

    Groups are connected components, identified by their lowest id. Each registration links only to
    the first one with the same account id and the first with the same email. This yields the same
    components as linking all pairs, with at most two edges per row and none for the vast majority
    that share neither.
    """
    identifiers = registrations.selectExpr(
        "raw_id",
        "nullif(user_id, '') AS account",
        f"nullif({folded('email')}, '') AS email",
    )
    links = identifiers
    for column in ("account", "email"):
        first_ids = identifiers.groupBy(column).agg(
            *exprs(f"min(raw_id) AS first_with_{column}")
        )
        links = skew_join(links, first_ids, [column], "left").drop(column)
    links = materialize(links, "registration_links")

    edges = links.selectExpr(
        "raw_id", "explode(array(first_with_account, first_with_email)) AS first_id"
    )
    components = connected_components(edges).withColumnRenamed("node", "raw_id")
    members = links.join(components, "raw_id", "left").selectExpr(
        "*", "coalesce(component, raw_id) AS group_id"
    )
    group_stats = members.groupBy("group_id").agg(
        *exprs(
            "count(*) AS group_size",
            "count_if(raw_id = first_with_account) AS distinct_user_ids",
            "count_if(raw_id = first_with_email) AS distinct_emails",
        )
    )
    return skew_join(members, group_stats, ["group_id"]).selectExpr(
        "raw_id", *group_stats.columns
    )
