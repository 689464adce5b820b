"""Test that sharding yields balanced shards with contiguous slots for any graph, cutting few edges."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import documents, make_edge_case_documents, prose
from tests.support import create_df, collect_normalized_rows
from watchlake.llm import sharding
from watchlake.llm.queries import document_shards
from watchlake.llm.tables import read_table

COUNTS = st.integers(0, 9)
MOVES = st.tuples(st.integers(0, 3), st.integers(0, 3)).filter(
    lambda move: move[0] != move[1]
)


def collect_shard_assignments(assignments, n_shards: int) -> dict[int, int]:
    """Map doc ids to shards, asserting that sizes differ by at most one and slots are contiguous."""
    rows = assignments.select("doc_id", "shard", "slot").collect()
    slots = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(n_shards)
    ]
    assert slots == [
        list(range(len(rows[shard::n_shards]))) for shard in range(n_shards)
    ]
    return {row.doc_id: row.shard for row in rows}


@given(st.dictionaries(MOVES, COUNTS), st.lists(COUNTS, min_size=4, max_size=4))
def test_move_quotas_never_exceed_shard_capacity(demand, capacity):
    quotas, remaining_capacity = sharding.compute_move_quotas(demand, capacity)
    assert all(0 <= quotas[move] <= demand[move] for move in demand)
    for shard in range(4):
        net_inflow = sum(
            n * ((dst == shard) - (src == shard)) for (src, dst), n in quotas.items()
        )
        assert remaining_capacity[shard] == capacity[shard] - net_inflow >= 0


def test_query_colocates_identical_texts(spark, sample_dir):
    actual = document_shards(spark, sample_dir)
    shard_by_id = collect_shard_assignments(actual, 8)
    docs = read_table(spark, sample_dir, "documents").collect()
    assert len({(doc.text, shard_by_id[doc.doc_id]) for doc in docs}) == len(
        {doc.text for doc in docs}
    )
    assert set(
        collect_normalized_rows(
            actual.select("doc_id", "size", "text_crc32", "law", "grown_shard")
        )
    ) == {
        (
            doc.doc_id,
            len(doc.text.encode()) + 1,
            zlib.crc32(doc.text.encode()),
            "rows",
            None,
        )
        for doc in docs
    }


def test_splits_oversized_group_and_keeps_small_groups_intact(spark):
    texts = (
        ["hot"] * 200
        + [f"pair {n // 2}" for n in range(100)]
        + list(map(str, range(301)))
    )
    docs = documents(spark, texts)
    shard_by_id = collect_shard_assignments(
        sharding.assign_shards(docs, sharding.link_identical_texts(docs)), 8
    )
    assert all(shard_by_id[n] == shard_by_id[n + 1] for n in range(200, 300, 2))
    assert max(Counter(shard_by_id[n] for n in range(200)).values()) > 50


def test_label_propagation_finds_communities_when_all_shards_are_full(spark):
    rng = random.Random(1)
    links = [
        (n, n // 20 * 20 + rng.randrange(20)) for n in range(400) for _ in range(4)
    ]
    degenerate_links = [(1, None), (2, 999), (3, 3), *links[:9]]
    edges = create_df(spark, "a bigint, b bigint", links + degenerate_links)
    shard_by_id = collect_shard_assignments(
        sharding.assign_shards(documents(spark, ["x"] * 400), edges, shards=4), 4
    )
    edge_cut_ratio = sum(
        shard_by_id[src] != shard_by_id[dst] for src, dst in links
    ) / len(links)
    assert edge_cut_ratio < 0.25, "dealing at random cuts about 0.7"


def test_links_documents_with_shared_paragraph(spark):
    paragraph = prose(1, 60)
    docs = documents(
        spark,
        [f"short\n{paragraph}", f"{paragraph}\nshort\n{paragraph}", "short", None],
    )
    assert collect_normalized_rows(sharding.link_shared_paragraphs(docs)) == [(1, 0)]


def test_writes_edge_case_rows_in_slot_order_and_handles_empty_input(spark, tmp_path):
    docs = make_edge_case_documents(spark)
    assignments = sharding.assign_shards(
        docs, sharding.link_identical_texts(docs), shards=2
    )
    assert collect_shard_assignments(assignments, 2).keys() == {1, 2, 3, 4, 5, None}
    sharding.write_shards(docs, assignments, str(tmp_path / "out"))
    slots = [
        pq.read_table(tmp_path / "out" / f"shard={n}")["slot"].to_pylist()
        for n in (0, 1)
    ]
    assert sum(map(len, slots)) == 8 and slots == list(map(sorted, slots))
    empty_docs = documents(spark, [])
    assert (
        sharding.assign_shards(
            empty_docs, sharding.link_identical_texts(empty_docs)
        ).collect()
        == []
    )
