"""Personalized recommendations of content that a user hasn't played.

An item's score for a user is its recent popularity multiplied by the user's highest affinity for
any of its genres, with a minimum multiplier of 1. Affinity is the ratio of how much of a genre the
user has played to how much an average user would have.

The exact top N is computed without scoring every user-item pair. Items are ranked by popularity in
one list per genre plus a global list, identified by the `shelf` column. Within a list, a user's
ranking matches the popularity ranking, so their top N is within the first N + k positions, where k
is the number of items in that list they have already played.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchlake.operators.frames import exprs
from watchlake.operators.joins import skew_join
from watchlake.operators.ordering import with_global_row_number
from watchlake.operators.ranking import top_n_per_group
from watchlake.scratch import materialize

# Both constants were tuned by predicting the last month before the cutoff from earlier months.

# Half-life of a viewer's contribution to an item's popularity.
HALF_LIFE_DAYS = 15

# Smoothing term added to a genre's observed and expected play counts to dampen rare genres.
AFFINITY_PRIOR = 0.1

# Sentinel key for the global list. It can't collide because no genre has an empty name.
_ALL_GENRES = "''"

# Rankings are joined in pages of this many items, which shuffles far less than joining per item.
_PAGE_SIZE = 16


def recommend(
    sessions: DataFrame, content_genres: DataFrame, before: date, top_n: int = 10
) -> DataFrame:
    """Return each user's `top_n` unplayed items, with `score`, from those other users played.

    Only sessions that start before the `before` date are used.
    """
    interactions = materialize(_build_interactions(sessions, before), "played")
    rankings = materialize(
        _rank_content_by_genre(interactions, content_genres), "shelves"
    )
    affinities = materialize(
        _compute_genre_affinities(interactions, rankings, top_n), "likings"
    )
    # Union played items with a null score so one shuffle can deduplicate, exclude them and rank.
    scored = (
        _generate_candidates(affinities, rankings)
        .unionByName(
            interactions.select("user_key", "content_key"), allowMissingColumns=True
        )
        .repartition("user_key")
        .groupBy("user_key", "content_key")
        .agg(*exprs("max(score) AS score", "bool_or(score IS NULL) AS is_played"))
        .filter("NOT is_played")
        .drop("is_played")
    )
    return top_n_per_group(
        scored, "user_key", [F.desc("score"), F.asc("content_key")], top_n
    )


def _build_interactions(sessions: DataFrame, before: date) -> DataFrame:
    """Weight user-item pairs by recency, in integer millionths so sums are order-independent."""
    age_days = f"datediff(DATE '{before}', max(start_ts))"
    return (
        sessions.filter(f"start_ts < TIMESTAMP '{before}'")
        .groupBy("user_key", "content_key")
        .agg(
            *exprs(
                f"1 + floor(1e6 * pow(0.5D, {age_days} / {HALF_LIFE_DAYS})) AS weight"
            )
        )
    )


def _rank_content_by_genre(
    interactions: DataFrame, content_genres: DataFrame
) -> DataFrame:
    """Rank played items by popularity per genre and overall; `place` is a global row number."""
    popularity = interactions.groupBy("content_key").agg(
        *exprs("sum(weight) AS popularity")
    )
    by_genre = popularity.join(
        content_genres.selectExpr("content_key", "genre_name AS shelf"), "content_key"
    )
    combined = by_genre.unionByName(
        popularity.selectExpr("*", f"{_ALL_GENRES} AS shelf")
    )
    return with_global_row_number(
        combined, [F.asc("shelf"), F.desc("popularity"), F.asc("content_key")], "place"
    )


def _compute_genre_affinities(
    interactions: DataFrame, rankings: DataFrame, top_n: int
) -> DataFrame:
    """Return the affinity (`liking`) and candidate position range for each user's preferred lists.

    The global list provides enough candidates on its own, so its last candidate's score is a lower
    bound (`lowest`) for the user's top N. Lists that score entirely below it are pruned.
    """
    (total_weight,) = interactions.selectExpr("coalesce(sum(weight), 1)").first()
    genre_stats = rankings.groupBy("shelf").agg(
        *exprs(
            "min(place) AS first_place",
            "max(place) AS end_of_shelf",
            "max(popularity) AS highest",
            f"sum(popularity) / {total_weight} AS share",
        )
    )
    user_genre_counts = (
        interactions.join(rankings, "content_key")
        .repartition("user_key")
        .groupBy("user_key", "shelf")
        .agg(*exprs("count(*) AS played_here"))
    )
    user_counts = interactions.groupBy("user_key").agg(
        *exprs("count(*) AS played_in_all")
    )

    def build_last_position_expr(play_count_col: str) -> str:
        return f"least(first_place + {play_count_col} + {top_n - 1}, end_of_shelf) AS last_place"

    score_thresholds = (
        user_counts.crossJoin(F.broadcast(genre_stats.filter(f"shelf = {_ALL_GENRES}")))
        .selectExpr(*user_counts.columns, build_last_position_expr("played_in_all"))
        .join(
            rankings.selectExpr("place AS last_place", "popularity AS lowest"),
            "last_place",
        )
        .drop("last_place")
    )
    prior = f"{AFFINITY_PRIOR}D"
    return (
        skew_join(
            user_genre_counts.join(score_thresholds, "user_key"), genre_stats, ["shelf"]
        )
        .selectExpr(
            "*",
            f"(played_here + {prior}) / (played_in_all * share + {prior}) AS liking",
        )
        .filter("liking >= 1 AND liking * highest >= lowest")
        .selectExpr(
            "user_key",
            "liking",
            "lowest",
            "first_place",
            build_last_position_expr("played_here"),
        )
    )


def _generate_candidates(affinities: DataFrame, rankings: DataFrame) -> DataFrame:
    """Score the items in each candidate range, dropping those below the user's `lowest` score."""
    pages = rankings.groupBy(*exprs(f"place div {_PAGE_SIZE} AS page")).agg(
        *exprs("collect_list(struct(place, content_key, popularity)) AS entries")
    )
    candidate_pages = affinities.selectExpr(
        "*",
        f"explode(sequence(first_place div {_PAGE_SIZE}, last_place div {_PAGE_SIZE})) AS page",
    )
    return (
        skew_join(candidate_pages, pages, ["page"])
        .selectExpr("* EXCEPT (entries)", "inline(entries)")
        .filter(
            "place BETWEEN first_place AND last_place AND liking * popularity >= lowest"
        )
        .selectExpr("user_key", "content_key", "liking * popularity / 1e6 AS score")
    )
