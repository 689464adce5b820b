"""Near-duplicate detection: MinHash LSH generates candidate edges, verified on full shingle sets.

1. Documents with identical shingle sets are linked directly, and one representative continues.
2. Each bucket forms a star graph, with an edge (a row of `rays`) from its centre to every other
   member, so a document is a leaf of at most one edge per band.
3. An unmatched leaf, one that isn't similar to its centre, may still match another leaf. Stars with
   unmatched leaves are searched exactly, in blocks of bounded size that emit only spanning edges.
4. Boilerplate can give a star millions of unmatched leaves. Before such a star is split into
   blocks, an exact bound prunes the leaves that share too few shingles with the others.

Any two similar documents that share a bucket end up in the same component, and no bucket is capped.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchlake.llm.minhash import SimilarityConfig
from watchlake.llm.tables import distinct_doc_ids, packed, unpack_rows
from watchlake.llm.workers import make_text_udf
from watchlake.operators.components import connected_components
from watchlake.operators.frames import exprs, first_per_key
from watchlake.operators.joins import skew_join
from watchlake.scratch import (
    materialize,
    write_and_reload,
    scratch_folder,
    temporary_scratch,
)

# Approximate number of shingles per block. Each task searches two blocks of a star.
BLOCK_SHINGLES = 1_000_000

_SKETCH_SCHEMA = "struct<n_shingles: bigint, digest: binary, buckets: array<bigint>>"
_EDGE_COLUMNS = ["centre_id", "doc_id"]


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the smallest id in the connected component, and that document is the one kept.
    Null texts and texts without words match nothing. Rows that share a `doc_id` count as one
    document with the edges of all their texts. Rows with a null id match nothing and are kept.
    """
    spark = docs.sparkSession
    sketch_udf = make_text_udf(spark, _SKETCH_SCHEMA, similarity.sketches)
    with temporary_scratch():
        sketches = materialize(
            docs.select("doc_id", F.inline(F.array(sketch_udf("text")))), "sketches"
        )
        valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        edges = _find_exact_duplicate_edges(valid_sketches).union(
            _find_near_duplicate_edges(valid_sketches, docs, similarity)
        )
        components = connected_components(edges).toDF("doc_id", "root")
        groups = sketches.join(components, "doc_id", "left").selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(root, doc_id) AS component_id",
            "root IS NULL AS kept",
        )
        return write_and_reload(groups, scratch_folder(spark, "near_duplicates"))


def remove_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the representative document of each near-duplicate group, with all its columns.

    If several rows share a kept `doc_id`, keep the one whose text sorts first (nulls last).
    """
    id_counts = (
        find_near_duplicate_groups(docs, similarity).groupBy("doc_id", "kept").count()
    )
    duplicate_ids = materialize(id_counts.filter("NOT kept OR count > 1"), "doubtful")
    repeated_rows = packed(docs, "doc_id").join(
        distinct_doc_ids(duplicate_ids.filter("kept")), "doc_id", "left_semi"
    )
    deduplicated_rows = first_per_key(
        repeated_rows, ["doc_id"], "struct(row.text IS NULL, row.text)"
    )
    unique_rows = packed(docs, "doc_id").join(
        distinct_doc_ids(duplicate_ids), "doc_id", "left_anti"
    )
    return unpack_rows(unique_rows.unionByName(deduplicated_rows))


def _find_exact_duplicate_edges(sketches: DataFrame) -> DataFrame:
    digest_groups = sketches.groupBy("digest").agg(
        *exprs("min(doc_id) AS first", "count(*) AS copies")
    )
    return skew_join(sketches, digest_groups.filter("copies > 1"), ["digest"]).select(
        "doc_id", "first"
    )


def _find_near_duplicate_edges(
    sketches: DataFrame, docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    members = materialize(_find_bucket_collisions(sketches), "buckets")
    texts = docs.select("doc_id", "text").join(
        distinct_doc_ids(members), "doc_id", "left_semi"
    )
    # Near duplicates compress so well that their file size would mislead Spark into a broadcast join.
    texts = materialize(texts.distinct(), "candidates").hint("merge")
    rays = materialize(
        _verify_edges(_build_star_edges(members), texts, similarity), "rays"
    )
    unresolved_stars = _prune_stars(_find_unresolved_stars(rays), texts, similarity)
    return (
        rays.filter("is_linked")
        .select(_EDGE_COLUMNS)
        .union(_links_of_strays(unresolved_stars, texts, similarity))
    )


def _find_bucket_collisions(sketches: DataFrame) -> DataFrame:
    """Return the members of buckets that contain several distinct shingle sets.

    `ties` is the number of such buckets that a document belongs to.
    """
    representatives = sketches.groupBy("digest", "n_shingles").agg(
        *exprs("min(doc_id) AS doc_id", "any_value(buckets) AS buckets")
    )
    members = representatives.selectExpr(
        "explode(buckets) AS bucket", "doc_id", "n_shingles"
    )
    shared_buckets = members.groupBy("bucket").count().filter("count > 1")
    return skew_join(members, shared_buckets, ["bucket"], "left_semi").selectExpr(
        "*", "count(*) OVER (PARTITION BY doc_id) AS ties"
    )


def _build_star_edges(members: DataFrame) -> DataFrame:
    """Build a candidate edge from each bucket's centre to every other member.

    The centre is the member with the most collisions, which among near duplicates is the original.
    """
    centre_expr = "min(struct(-ties, doc_id)).doc_id AS centre_id"
    centres = members.groupBy("bucket").agg(*exprs(centre_expr))
    edges = skew_join(members, centres, ["bucket"]).filter("doc_id != centre_id")
    return edges.select(*_EDGE_COLUMNS, "n_shingles").distinct()


def _verify_edges(
    rays: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add `is_linked`. The centre's text is joined last to avoid shuffling it once per edge."""
    is_linked_udf = make_text_udf(rays.sparkSession, "boolean", similarity.links)
    return (
        rays.join(texts, "doc_id")
        .join(texts.toDF("centre_id", "centre_text"), "centre_id")
        .select(*rays.columns, is_linked_udf("text", "centre_text").alias("is_linked"))
    )


def _find_unresolved_stars(rays: DataFrame) -> DataFrame:
    """Return the edges of stars that have several leaves, at least one of them unmatched.

    Each row includes the star's block counts for unmatched and matched leaves.
    """
    rays = rays.select(*_EDGE_COLUMNS, "n_shingles", "is_linked")
    star_stats = rays.groupBy("centre_id").agg(
        *exprs(
            f"ceil(sum(IF(is_linked, 0, n_shingles)) / {BLOCK_SHINGLES}) AS stray_blocks",
            f"ceil(sum(IF(is_linked, n_shingles, 0)) / {BLOCK_SHINGLES}) AS linked_blocks",
            "min(n_shingles) AS smallest",
            "count(*) AS rays",
        )
    )
    is_unresolved = "stray_blocks > 0 AND rays > 1"
    return materialize(
        skew_join(rays, star_stats.filter(is_unresolved), ["centre_id"]), "open_stars"
    )


def _prune_stars(
    rays: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Prune leaves that cannot reach the similarity threshold from oversized stars.

    A star is oversized if its unmatched leaves fill several blocks. Pruning repeats as long as it
    halves the cost of the block search.
    """
    is_oversized = "stray_blocks > 1"
    previous_cost = float("inf")
    min_union_size = "n_shingles + greatest(smallest - shared, 0)"
    while True:
        oversized = rays.filter(is_oversized)
        (cost,) = oversized.selectExpr("coalesce(sum(stray_blocks), 0)").first()
        if not 0 < cost < previous_cost / 2:
            return rays
        candidates = oversized.join(
            _count_shared_shingles(oversized, texts, similarity), _EDGE_COLUMNS
        ).filter(f"100 * shared >= {similarity.percent} * ({min_union_size})")
        rays = _find_unresolved_stars(
            candidates.drop("shared").unionByName(rays.filter(f"NOT {is_oversized}"))
        )
        previous_cost = cost


def _count_shared_shingles(
    rays: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Count, as `shared`, each leaf's shingles that occur in a leaf it isn't yet connected to."""
    join_keys = ["centre_id", "shingle"]
    shingles = _with_shingles(rays, texts, similarity).selectExpr(
        *_EDGE_COLUMNS,
        "IF(is_linked, centre_id, doc_id) AS side",
        "explode_outer(shingles) AS shingle",
    )
    shingle_flags = shingles.groupBy(join_keys).agg(
        *exprs("min(side) < max(side) AS is_shared")
    )
    shared_shingles = skew_join(
        shingles, shingle_flags.filter("is_shared"), join_keys, "left_semi"
    )
    return materialize(
        shared_shingles.groupBy(_EDGE_COLUMNS).agg(*exprs("count(*) AS shared")),
        "shared",
    )


def _links_of_strays(
    rays: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find spanning edges between unmatched leaves and the other leaves of their star.

    Each block of unmatched leaves is paired once with every block of its star. Most stars have only
    one or two blocks.
    """

    def find_spanning_edges(block_pair: pa.Table) -> pa.Table:
        shingle_sets = [
            shingles.values.to_numpy() for shingles in block_pair["shingles"]
        ]
        endpoints = similarity.spanning_links(
            shingle_sets, joined=block_pair["is_linked"].to_numpy()
        )
        return pa.table(
            [block_pair["doc_id"].take(indices) for indices in endpoints],
            ["one", "other"],
        )

    block_expr = """IF(is_linked, stray_blocks, 0)
        + pmod(xxhash64(doc_id), IF(is_linked, linked_blocks, stray_blocks))"""
    # Searching a pair also covers matches within each block, so only a lone block pairs with itself.
    other_blocks_expr = (
        "sequence(0, stray_blocks + IF(is_linked, 0, linked_blocks) - 1)"
    )
    id_type = dict(rays.dtypes)["doc_id"]
    return (
        _with_shingles(rays, texts, similarity)
        .selectExpr(
            "*", f"{block_expr} AS block", f"explode({other_blocks_expr}) AS other"
        )
        .filter("block != other OR stray_blocks + linked_blocks = 1")
        .selectExpr(
            *_EDGE_COLUMNS,
            "is_linked",
            "shingles",
            "sort_array(array(block, other)) AS blocks",
        )
        .groupBy("centre_id", "blocks")
        .applyInArrow(find_spanning_edges, f"one {id_type}, other {id_type}")
    )


def _with_shingles(
    rays: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    shingles_udf = make_text_udf(
        rays.sparkSession,
        "array<bigint>",
        lambda batch: [
            shingles.view(np.int64) for shingles in similarity.shingle_sets(batch)
        ],
    )
    return rays.join(texts, "doc_id").withColumn("shingles", shingles_udf("text"))
