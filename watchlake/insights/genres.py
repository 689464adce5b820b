"""Genre rankings by country and rollups over the genre hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchlake.functions.numbers import percent
from watchlake.gold.dimensions import deduplicate_genre_tree
from watchlake.operators.frames import exprs, optimizer_barrier
from watchlake.operators.hierarchy import ancestor_chains
from watchlake.operators.joins import skew_join, null_safe_join
from watchlake.operators.ranking import top_n_per_group


def top_genres_by_country(
    viewings: DataFrame, users: DataFrame, content_genres: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each country's most viewed genres, with their share of its total sessions."""
    with_country = viewings.join(
        users.selectExpr("user_key", "country_name"), "user_key"
    )
    # Block per-branch predicate pushdown so that both branches below reuse the same shuffle.
    with_country = optimizer_barrier(with_country, ["content_key"])
    country_totals = with_country.groupBy("country_name").agg(
        *exprs("sum(views) AS country_views")
    )
    by_genre = (
        with_country.join(
            content_genres.selectExpr("content_key", "genre_name"), "content_key"
        )
        .groupBy("country_name", "genre_name")
        .agg(
            *exprs(
                "sum(views) AS total_views",
                "count(DISTINCT user_key) AS unique_viewers",
            )
        )
    )
    order = [F.desc("total_views"), F.asc("genre_name")]
    top_genres = top_n_per_group(by_genre, "country_name", order, top_n)
    return null_safe_join(
        top_genres, country_totals, ["country_name"], "inner"
    ).selectExpr(
        *top_genres.columns, f"{percent('total_views', 'country_views')} AS share_pct"
    )


def genre_tree_rollup(
    genre_tree: DataFrame, content_genres: DataFrame, viewings: DataFrame
) -> DataFrame:
    """Return each genre node's full path and the content, view and viewer counts of its subtree."""
    chains = ancestor_chains(genre_tree, "genre_id", "parent_genre_id", "genre_name")
    chain_by_name = (
        deduplicate_genre_tree(genre_tree)
        .join(chains, "genre_id")
        .select("genre_name", "chain")
    )
    content_ancestors = (
        skew_join(
            content_genres.select("content_key", "genre_name"),
            chain_by_name,
            ["genre_name"],
        )
        .selectExpr("content_key", "explode(chain) AS genre_id")
        .distinct()
    )
    content_counts = content_ancestors.groupBy("genre_id").agg(
        *exprs("count(*) AS contents")
    )
    view_metrics = (
        viewings.join(content_ancestors, "content_key")
        .groupBy("genre_id")
        .agg(*exprs("sum(views) AS views", "count(DISTINCT user_key) AS viewers"))
    )
    return (
        chains.join(content_counts, "genre_id", "left")
        .join(view_metrics, "genre_id", "left")
        .selectExpr(
            "genre_id",
            "labels[0] AS genre_name",
            "array_join(reverse(labels), ' > ') AS genre_path",
            "size(chain) AS depth",
            "reaches_cycle",
            "coalesce(contents, 0) AS total_contents",
            "coalesce(views, 0) AS total_views",
            "coalesce(viewers, 0) AS unique_viewers",
        )
    )
