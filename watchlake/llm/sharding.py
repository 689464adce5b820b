"""Sharding that keeps linked documents together, by balanced label propagation.

See Ugander and Backstrom, "Balanced Label Propagation for Partitioning Massive Graphs" (WSDM 2013).
Linked documents are dealt out evenly. Round by round each then asks to move to the shard that holds
most of its neighbours, and quotas admit as many as fit. Documents without links have no wish, so
they are placed last and fill every shard to its capacity.

All work on documents is SQL. The application sees only counts per pair of shards.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchlake.llm.tables import packed
from watchlake.operators.frames import exprs
from watchlake.operators.joins import skew_join, null_safe_join
from watchlake.scratch import (
    materialize,
    write_and_reload,
    scratch_folder,
    temporary_scratch,
)

NUM_SHARDS = 8
ROUNDS = 6

# Rankings run in this many independent parts, so that no shard is ever sorted by one task.
_CELLS = 4096


def link_identical_texts(docs: DataFrame) -> DataFrame:
    """Link each document to the first one with the same text. A null text equals none."""
    return _build_star_links(docs.selectExpr("doc_id", "unhex(md5(text)) AS feature"))


def link_shared_paragraphs(docs: DataFrame, least_bytes: int = 200) -> DataFrame:
    """Link each document to the first holder of each of its lines of at least `least_bytes`."""
    paragraphs = (
        rf"filter(split(text, '\n'), line -> octet_length(line) >= {least_bytes})"
    )
    hashes = f"array_distinct(transform({paragraphs}, line -> xxhash64(line)))"
    return _build_star_links(docs.selectExpr("doc_id", f"explode({hashes}) AS feature"))


def _build_star_links(features: DataFrame) -> DataFrame:
    features = materialize(features, "features")
    firsts = features.groupBy("feature").agg(
        *exprs("min(doc_id) AS neighbour", "count(*) AS n")
    )
    linked = skew_join(features, firsts.filter("n > 1"), ["feature"])
    return linked.filter("doc_id != neighbour").select("doc_id", "neighbour")


def assign_shards(
    docs: DataFrame, links: DataFrame, shards: int = NUM_SHARDS, rounds: int = ROUNDS
) -> DataFrame:
    """One row per distinct `doc_id` with its `shard` and its `slot` there, gapless from 0.

    The shards' document counts are at most one apart, so a group that exceeds a shard is split.
    `links` has two columns of ids; direction, repeats, loops and unknown ids are ignored. Null is
    placed like any other id but has no links. Ties are settled by a hash of the id, which also
    shuffles the slots, so the result doesn't depend on partitioning or on retries.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    with temporary_scratch():
        ids = materialize(docs.select("doc_id").distinct(), "ids")
        edges = materialize(_build_symmetric_edges(links, ids), "edges")
        placed = materialize(_assign_round_robin(edges, shards), "shards")
        capacities = _compute_balanced_shard_sizes(ids.count(), shards)
        loads = _compute_balanced_shard_sizes(placed.count(), shards)
        room = [capacity - load for capacity, load in zip(capacities, loads)]
        placed, room = _propagate_labels(placed, edges, room, rounds)

        fillers = _assign_by_capacity(ids.join(placed, "doc_id", "left_anti"), room)
        everyone = materialize(
            placed.select("doc_id", "shard").union(fillers), "shards"
        )
        slots = _with_group_index(everyone, "slot", within=["shard"])
        return write_and_reload(slots, scratch_folder(docs.sparkSession, "placement"))


def with_shards(docs: DataFrame, placement: DataFrame) -> DataFrame:
    """Every row with the `shard` and `slot` of its id, in place of any columns so named."""
    # A placement has a row per document, so it is never one to broadcast.
    rows = packed(docs.drop("shard", "slot"), "doc_id")
    placement = placement.hint("merge")
    return null_safe_join(rows, placement, ["doc_id"], "inner").select(
        "row.*", "shard", "slot"
    )


def write_shards(docs: DataFrame, placement: DataFrame, path: str) -> None:
    """Write a new folder per shard, whose files hold its rows in the order of their slots."""
    ordered = with_shards(docs, placement).orderBy("shard", "slot")
    ordered.write.partitionBy("shard").parquet(path)


def _build_symmetric_edges(links: DataFrame, ids: DataFrame) -> DataFrame:
    known = (
        links.toDF("one", "other")
        .filter("one != other")
        .join(ids.toDF("one"), "one", "left_semi")
        .join(ids.toDF("other"), "other", "left_semi")
    )
    return known.selectExpr(
        "stack(2, one, other, other, one) AS (doc_id, neighbour)"
    ).distinct()


def _compute_balanced_shard_sizes(documents: int, shards: int) -> list[int]:
    return [len(range(shard, documents, shards)) for shard in range(shards)]


def _assign_round_robin(edges: DataFrame, shards: int) -> DataFrame:
    """Deal out the best-linked documents first, so that the largest hubs start apart."""
    ranked = _with_group_index(
        edges.groupBy("doc_id").count(), "seniority", first="floor(log2(count))"
    )
    return ranked.selectExpr(
        "doc_id", "seniority", f"int(seniority % {shards}) AS shard"
    )


def _propagate_labels(
    placed: DataFrame, edges: DataFrame, room: list[int], rounds: int
) -> tuple[DataFrame, list[int]]:
    was_idle = False
    for number in range(rounds):
        wishes = materialize(
            _propose_moves(placed, edges, juniors_follow=number % 2 == 0), "wishes"
        )
        demand = wishes.groupBy("shard", "target").agg(F.count_if("may_move")).collect()
        quotas, room = compute_move_quotas(
            {(shard, target): n for shard, target, n in demand}, room
        )
        is_idle = not any(quotas.values())
        if not demand or (is_idle and was_idle):
            break
        if not is_idle:
            placed = materialize(
                _apply_moves(placed, wishes, quotas, len(room)), "shards"
            )
        was_idle = is_idle
    return placed, room


def _propose_moves(
    placed: DataFrame, edges: DataFrame, juniors_follow: bool
) -> DataFrame:
    """The documents that would cut fewer edges in a `target` shard, and by what `gain`.

    Neighbours that move at once could trade places for ever. So a document only follows a leader:
    in one round a more senior neighbour, in the next a more junior one.
    """
    standing = "-seniority" if juniors_follow else "seniority"
    neighbours = placed.selectExpr(
        "doc_id AS neighbour", "shard AS target", f"{standing} AS lead"
    )
    return (
        edges.join(neighbours, "neighbour")
        .groupBy("doc_id", "target")
        .agg(*exprs("count(*) AS pull", "max(lead) AS lead"))
        .join(placed, "doc_id")
        .groupBy("doc_id", "seniority", "shard")
        .agg(
            *exprs(
                "max(struct(pull, lead, target)) AS best",
                "max(pull) - max(IF(target = shard, pull, 0)) AS gain",
            )
        )
        .filter("gain > 0")
        .selectExpr(
            "doc_id",
            "shard",
            "best.target",
            "gain",
            "abs(best.lead) AS leader",
            f"best.lead > {standing} AS may_move",
        )
    )


def compute_move_quotas(
    demand: Mapping[tuple[int, int], int], room: Sequence[int]
) -> tuple[dict[tuple[int, int], int], list[int]]:
    """How many may move between each two shards, and the room that is then left in each.

    Opposite moves cancel out and are always admitted. Others take free room and leave some behind.
    """
    quotas = {
        move: min(count, demand.get(move[::-1], 0)) for move, count in demand.items()
    }
    room = list(room)
    for _ in range(len(room)):
        for (shard, target), count in sorted(demand.items()):
            extra = min(count - quotas[shard, target], room[target])
            quotas[shard, target] += extra
            room[target] -= extra
            room[shard] += extra
    return quotas, room


def _apply_moves(
    placed: DataFrame,
    wishes: DataFrame,
    quotas: Mapping[tuple[int, int], int],
    shards: int,
) -> DataFrame:
    """Admit the greatest gains first, and among equals the followers of the smallest hubs."""
    table = ", ".join(
        f"{quotas.get(divmod(move, shards), 0)}L" for move in range(shards**2)
    )
    urgency = "64 * floor(log2(gain)) + floor(log2(leader + 1))"
    admitted = (
        _with_group_index(
            wishes.filter("may_move"), "turn", within=["shard", "target"], first=urgency
        )
        .filter(f"turn < array({table})[shard * {shards} + target]")
        .select("doc_id", "target")
    )
    return placed.join(admitted, "doc_id", "left").selectExpr(
        "doc_id", "seniority", "coalesce(target, shard) AS shard"
    )


def _assign_by_capacity(ids: DataFrame, room: Sequence[int]) -> DataFrame:
    limits = ", ".join(f"{limit}L" for limit in accumulate(room))
    shard = f"size(filter(array({limits}), filled -> filled <= turn))"
    return _with_group_index(ids, "turn").selectExpr("doc_id", f"{shard} AS shard")


def _with_group_index(
    rows: DataFrame, name: str, within: Sequence[str] = (), first: str = "0"
) -> DataFrame:
    """Number each group from 0: by the small integer `first`, falling, and then by hash.

    Rows are numbered inside their cell; a running sum over the cells' sizes supplies the rest.
    """
    cell = f"pmod(xxhash64('{name}', doc_id), {_CELLS}) - {_CELLS} * ({first}) AS cell"
    celled = rows.selectExpr("*", cell)
    key = [*within, "cell"]
    group = f"PARTITION BY {', '.join(within)}" if within else ""
    earlier = f"sum(count) OVER ({group} ORDER BY cell) - count AS earlier"
    offsets = celled.groupBy(*key).count().selectExpr(*key, earlier)
    place = f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY hash(doc_id), doc_id)"
    return celled.join(offsets, key).selectExpr(
        *rows.columns, f"earlier + {place} - 1 AS {name}"
    )
