"""Tests comparing generic operators with brute force on small, skewed and edge-case inputs."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, sort_rows, collect_normalized_rows, utc
from watchlake.operators import constraints, ranking
from watchlake.operators.changes import diff_snapshots, replay_edits
from watchlake.operators.components import connected_components
from watchlake.operators.hierarchy import ancestor_chains
from watchlake.operators.intervals import interval_join
from watchlake.operators.merge import merge_rows, find_missing_rows
from watchlake.operators.ordering import (
    as_of_join,
    with_global_row_number,
    with_range_slices,
    with_previous,
)
from watchlake.operators.substrings import find_substring_matches


@pytest.fixture
def chance():
    return random.Random(7)


def hour(offset: int | None):
    return None if offset is None else utc("1970-01-01") + timedelta(hours=offset)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_interval_join_matches_exactly_the_containing_intervals(spark, chance, how):
    keys = [1, 1, 1, 2, 3, None]
    points = [
        (n, chance.choice(keys), hour(chance.randrange(-200, 200))) for n in range(300)
    ]
    intervals = []
    for n in range(80):
        start = chance.randrange(-150, 200)
        end = chance.choice(
            [None, *(start + d for d in (0, 1, 6, 89, 96, 97, -3, 60_000_000))]
        )
        intervals.append((n, chance.choice(keys), hour(start), hour(end)))

    expected = []
    for point_id, key, ts in points:
        matching_ids = [
            n for n, k, s, e in intervals if key and k == key and s <= ts <= (e or ts)
        ]
        expected += [
            (point_id, n) for n in matching_ids or ([None] if how == "left" else [])
        ]
    joined_df = interval_join(
        create_df(spark, "point int, key int, moment timestamp", points),
        create_df(
            spark, "span int, key int, opens timestamp, closes timestamp", intervals
        ),
        ["key"],
        at="moment",
        start="opens",
        end="closes",
        how=how,
    )
    assert joined_df.columns == ["point", "key", "moment", "span", "opens", "closes"]
    assert collect_normalized_rows(joined_df.select("point", "span")) == sort_rows(
        expected
    )


def test_interval_join_scales_linearly_on_single_key_with_dense_short_intervals(spark):
    ids_df = spark.range(200_000)
    ts_expr = "timestamp_millis(id * 100)"
    joined_df = interval_join(
        ids_df.selectExpr("1 AS key", "id AS point", f"{ts_expr} AS moment"),
        ids_df.selectExpr(
            "1 AS key", "id AS span", f"{ts_expr} AS opens", f"{ts_expr} AS closes"
        ),
        ["key"],
        at="moment",
        start="opens",
        end="closes",
    )
    assert (
        tuple(joined_df.selectExpr("count(*)", "count_if(point = span)").first())
        == (200_000,) * 2
    )


def test_with_previous_forward_fills_across_all_null_slices(spark, chance, many_slices):
    keys = [chance.choice([5] * 12 + list(range(9))) for _ in range(600)]
    rows = [
        (key, n, n if chance.random() < 0.01 or n < 9 else None)
        for n, key in enumerate(keys)
    ]
    expected, latest = [], {}
    for key, n, value in rows:
        expected.append((n, latest.get(key)))
        latest[key] = latest.get(key) if value is None else value

    sliced_df = with_range_slices(
        create_df(spark, "key int, n int, value int", rows), ["key", "n"]
    )
    assert sliced_df.filter("key = 5").select("_slice").distinct().count() > 3
    result_df = with_previous(sliced_df, "key", ["n"], "value", "previous")
    assert collect_normalized_rows(result_df.select("n", "previous")) == sort_rows(
        expected
    )


def test_as_of_join_matches_latest_change_at_or_before_timestamp(
    spark, chance, many_slices
):
    changes = [
        (
            chance.choice([1, 1, 1, 2]),
            chance.randrange(10, 30),
            n,
            chance.choice([f"v{n}", None]),
        )
        for n in range(60)
    ]
    rows = [
        (n, chance.choice([1, 1, 2, 3, None]), chance.randrange(40)) for n in range(300)
    ]
    expected = []
    for n, key, ts in rows:
        prior_changes = sorted(
            change for change in changes if change[0] == key and change[1] <= ts
        )
        expected.append((n, {"value": prior_changes[-1][3]} if prior_changes else None))
    result_df = as_of_join(
        create_df(spark, "n int, key int, moment int", rows),
        create_df(spark, "key int, since int, serial int, value string", changes),
        "key",
        at="moment",
        order=["since", "serial"],
        name="change",
    )
    assert collect_normalized_rows(result_df.select("n", "change")) == sort_rows(
        expected
    )


def test_global_row_number_has_no_gaps_across_slices(spark, chance, many_slices):
    values = chance.sample(range(10_000), 500)
    df = create_df(spark, "value int", [(value,) for value in [*values, None]])
    result_df = with_global_row_number(
        df, [F.desc_nulls_first("value")], "id", first=1001
    )
    assert collect_normalized_rows(result_df) == list(
        enumerate([None, *sorted(values, reverse=True)], start=1001)
    )


def test_top_n_keeps_null_group_and_respects_limit(spark):
    df = create_df(
        spark, "kind string, score int", [("a", 1), ("a", 3), ("a", 2), (None, 4)]
    )
    order = [F.desc("score")]
    assert collect_normalized_rows(ranking.top_n(df, order, 2)) == [
        (1, None, 4),
        (2, "a", 3),
    ]
    per_group_df = ranking.top_n_per_group(df, "kind", order, 2)
    assert collect_normalized_rows(per_group_df) == [
        ("a", 1, 3),
        ("a", 2, 2),
        (None, 1, 4),
    ]


def test_replay_edits_matches_sequential_execution(spark, chance, many_slices):
    operations = ["UPDATE"] * 12 + ["INSERT", "DELETE", "delete", "MERGE"]
    edits = [
        (
            chance.randrange(50),
            edit_id,
            chance.choice([2] * 10 + list(range(8))),
            chance.choice(operations),
            chance.choice([edit_id, None]),
        )
        for edit_id in range(500)
    ]
    initial_rows = [(0, -1), (1, None), (2, -2), (9, -9)]
    state = {key: {"value": value} for key, value in initial_rows}
    expected = []
    for _, edit_id, key, operation, value in sorted(edits):
        old_row = state.get(key)
        if operation in (("UPDATE", "DELETE") if old_row else ("INSERT",)):
            state[key] = None if operation == "DELETE" else {"value": value}
            expected.append((edit_id, True, old_row, state[key]))
        else:
            expected.append((edit_id, False, None, None))
    edit_schema = (
        "changed_at int, edit_id int, key int, operation_type string, value int"
    )
    result_df = replay_edits(
        create_df(spark, "key int, value int", initial_rows),
        create_df(spark, edit_schema, edits),
        "key",
        ["value"],
    )
    assert collect_normalized_rows(
        result_df.select("edit_id", "applied", "old_row", "new_row")
    ) == sort_rows(expected)


def test_diff_snapshots_distinguishes_null_values_from_missing_rows(spark):
    old_df = create_df(
        spark, "key int, v string", [(1, None), (2, None), (3, "a"), (4, None)]
    )
    new_df = create_df(
        spark, "key int, v string", [(1, None), (2, ""), (3, "a"), (5, None)]
    )
    assert collect_normalized_rows(diff_snapshots(old_df, new_df, "key", ["v"])) == [
        (2, "UPDATE", {"v": None}, {"v": ""}),
        (4, "DELETE", {"v": None}, None),
        (5, "INSERT", None, {"v": None}),
    ]


def test_connected_components_handles_long_shuffled_chains_and_star_graphs(
    spark, chance
):
    chain = chance.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, n) for n in range(400, 500)),
        (7000, 7000),
        (1, None),
    ]
    edges += [
        (chance.randrange(1000, 1200), chance.randrange(1000, 1200)) for _ in range(120)
    ]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        if dst is not None:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert collect_normalized_rows(
        connected_components(create_df(spark, "a int, b int", edges))
    ) == sort_rows(expected)


def test_ancestor_chains_stop_at_roots_missing_parents_and_cycles(spark, chance):
    parents = {n: n - 1 for n in range(130)}
    parents |= {n: chance.choice([None, n, *range(200, 245)]) for n in range(200, 240)}
    parents |= {300: 301, 301: 302, 302: 300, 303: 300, 304: 304, 305: None}
    expected = []
    for node in parents:
        chain = [node]
        while (ancestor := parents[chain[-1]]) in parents and ancestor not in chain:
            chain.append(ancestor)
        expected.append((node, chain, [str(n % 3) for n in chain], ancestor in chain))
    rows = [(node, parent, str(node % 3)) for node, parent in parents.items()]
    hierarchy_df = create_df(spark, "id int, parent int, name string", rows)
    assert collect_normalized_rows(
        ancestor_chains(hierarchy_df, "id", "parent", "name")
    ) == sort_rows(expected)


def test_substrings_match_at_any_position(spark, chance):
    def random_string(max_length: int) -> str:
        return "".join(chance.choices("aab%_\\é😀", k=chance.randint(1, max_length)))

    texts = [random_string(25) for _ in range(40)] + ["", "z" * 3000 + "the very end"]
    names = {random_string(10) for _ in range(300)} | {
        text[3:-1] for text in texts if len(text) > 4
    }
    names |= {"the very end", "the very end!", "z" * 3001}
    result_df = find_substring_matches(
        create_df(spark, "name string", [(name,) for name in names]),
        create_df(spark, "body string", [(text,) for text in [*texts, None]]),
    )
    assert collect_normalized_rows(result_df) == sort_rows(
        (n,) for n in names if any(n in text for text in texts)
    )


def test_merge_matches_null_keys_and_updates_only_specified_columns(spark):
    schema = "key int, kept string, changed string"
    target_df = create_df(
        spark, schema, [(1, "old", "old"), (2, "old", "old"), (None, None, "old")]
    )
    source_df = create_df(
        spark, schema, [(2, "new", None), (3, "new", "new"), (None, "new", "new")]
    )
    assert collect_normalized_rows(
        find_missing_rows(target_df, source_df, ["key"])
    ) == [(3, "new", "new")]
    assert collect_normalized_rows(
        merge_rows(target_df, source_df, ["key"], ["changed"])
    ) == [
        (1, "old", "old"),
        (2, "old", None),
        (3, "new", "new"),
        (None, None, "new"),
    ]


def test_constraint_errors_describe_the_violation(spark):
    parent_df = create_df(spark, "a int, b int", [(1, None), (1, None), (2, 2)])
    child_df = create_df(spark, "a int, b int", [(1, None), (None, 5), (2, 2)])
    constraints.require_foreign_keys(
        child_df, {"parent": (parent_df, ["a", "b"])}, "child"
    )
    with pytest.raises(
        constraints.ConstraintViolationError, match='parent lacks: 1, such as {"b":5}'
    ):
        constraints.require_foreign_keys(
            child_df, {"parent": (parent_df, ["b"])}, "child"
        )
    with pytest.raises(
        constraints.ConstraintViolationError, match="parent repeats keys"
    ):
        constraints.require_unique(parent_df, ["a", "b"], "parent")
