"""Validate sketches against exact counts, and ML models against brute force and held-out data."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tests.awkward_rows import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    create_df,
    collect_normalized_rows,
    run_duckdb,
    utc,
    write_inputs,
)
from watchlake.defaults import CUTOFF_DATE
from watchlake.expected import build_expected_sql
from watchlake.learning import recommendations
from watchlake.learning.queries import (
    learn_ad_click_probability,
    learn_content_recommendations,
)


def test_click_model_beats_average_ctr_baseline(spark, data_dir):
    input_dir = f"{data_dir}/sf0.1"
    scored = collect_normalized_rows(learn_ad_click_probability(spark, input_dir))
    ((ctr, holdout_count),) = collect_normalized_rows(
        run_duckdb(
            input_dir,
            f"""SELECT avg(clicked::INT) FILTER (impression_ts < '{CUTOFF_DATE}'),
                       count(*) FILTER (impression_ts >= '{CUTOFF_DATE}')
                FROM ({build_expected_sql("timed_impressions")})""",
        )
    )
    assert len(scored) == len({row[0] for row in scored}) == holdout_count
    log_loss = -sum(math.log(p if clicked else 1 - p) for _, _, clicked, p in scored)
    baseline_log_loss = -sum(
        math.log(ctr if clicked else 1 - ctr) for _, _, clicked, _ in scored
    )
    assert log_loss < 0.97 * baseline_log_loss
    assert sum(row[3] for row in scored) == pytest.approx(
        sum(row[2] for row in scored), rel=0.2
    )


def test_holdout_labels_do_not_leak_into_click_model(spark, awkward_dir, tmp_path):
    scored = learn_ad_click_probability(spark, awkward_dir).drop("clicked")
    holdout_ids = {row[0] for row in collect_normalized_rows(scored)}
    tables = generate_edge_case_tables()
    for row in tables["raw_ad_impressions"]:
        if row["raw_impression_id"] in holdout_ids:
            row["clicked"] = "true"
    relabelled = learn_ad_click_probability(spark, write_inputs(tmp_path, tables))
    assert_same_rows(relabelled.drop("clicked"), scored)
    assert holdout_ids and all(
        0 < row[-1] < 1 for row in collect_normalized_rows(scored)
    )


@pytest.mark.parametrize("training_labels", [[], ["true"] * 50, ["false"] * 50])
def test_click_model_handles_single_class_or_empty_training_set(
    spark, tmp_path, training_labels
):
    rows = [
        {"impression_time": "2024-01-01", "ad_id": "a", "clicked": c}
        for c in training_labels
    ]
    rows += [{"impression_time": "2024-09-01", "ad_id": ad} for ad in ("a", "unseen")]
    tables = {
        "raw_ad_impressions": [
            {"raw_impression_id": n, **r} for n, r in enumerate(rows)
        ]
    }
    scored = collect_normalized_rows(
        learn_ad_click_probability(spark, write_inputs(tmp_path, tables))
    )
    assert len(scored) == 2 and all(0 < row[-1] < 1 for row in scored)


def test_recommendations_match_brute_force_scoring(spark, many_slices):
    rng = random.Random(4)
    plays = [
        (rng.randrange(40), int(rng.expovariate(0.04)) % 90, rng.randint(-20, 120))
        for _ in range(700)
    ]
    plays += [(100, content, 9) for content in range(90)] + [
        (101, c, 20_000) for c in range(86)
    ]
    genres = {
        content: rng.sample("abcdefgh", rng.randrange(4)) for content in range(95)
    }

    weights = defaultdict(dict)
    for user, content, age in sorted(plays, key=lambda play: -play[2]):
        if age > 0:
            weights[user][content] = 1 + int(
                1e6 * 0.5 ** (age / recommendations.HALF_LIFE_DAYS)
            )
    popularity = sum(map(Counter, weights.values()), Counter())

    def score(played: dict, content: int) -> float:
        affinities = [1.0]
        prior = recommendations.AFFINITY_PRIOR
        for genre in genres[content]:
            share = (
                sum(p for c, p in popularity.items() if genre in genres[c])
                / popularity.total()
            )
            played_in_genre = sum(genre in genres[c] for c in played)
            affinities.append((played_in_genre + prior) / (len(played) * share + prior))
        return max(affinities) * popularity[content] / 1e6

    expected = []
    for user, played in weights.items():
        top_k = sorted((-score(played, c), c) for c in popularity if c not in played)[
            :10
        ]
        expected += [
            (user, rank, c, -neg_score)
            for rank, (neg_score, c) in enumerate(top_k, start=1)
        ]

    sessions = [
        (user, c, utc(str(CUTOFF_DATE)) - timedelta(days=age)) for user, c, age in plays
    ]
    content_genres = [
        (content, genre) for content, names in genres.items() for genre in names
    ]
    actual = recommendations.recommend(
        create_df(
            spark, "user_key bigint, content_key bigint, start_ts timestamp", sessions
        ),
        create_df(spark, "content_key bigint, genre_name string", content_genres),
        before=CUTOFF_DATE,
    )
    assert_same_rows(
        actual, create_df(spark, "u bigint, r int, c bigint, s double", expected)
    )


def test_recommendations_beat_popularity_baseline_on_holdout(spark, data_dir):
    input_dir = f"{data_dir}/sf0.1"
    sessions_sql = build_expected_sql("silver_sessions")
    plays_sql = f"SELECT user_key, content_key, start_ts < '{CUTOFF_DATE}' FROM ({sessions_sql})"
    train = defaultdict(set)
    holdout = defaultdict(set)
    recommended = defaultdict(set)
    for user, content, is_training in collect_normalized_rows(
        run_duckdb(input_dir, plays_sql)
    ):
        (train if is_training else holdout)[user].add(content)
    for user, _, content, _ in collect_normalized_rows(
        learn_content_recommendations(spark, input_dir)
    ):
        recommended[user].add(content)
    assert recommended.keys() == train.keys()
    assert all(len(recommended[user] - played) == 10 for user, played in train.items())

    viewer_counts = Counter(content for played in train.values() for content in played)
    popular = sorted(
        viewer_counts, key=lambda content: (-viewer_counts[content], content)
    )
    hits = baseline_hits = 0
    for user in train.keys() & holdout.keys():
        baseline = [
            c for c in popular[: 10 + len(train[user])] if c not in train[user]
        ][:10]
        hits += bool(holdout[user] & recommended[user])
        baseline_hits += bool(holdout[user].intersection(baseline))
    assert hits > baseline_hits
