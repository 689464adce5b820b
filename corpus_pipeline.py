"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the full output of the previous one and preserves the columns of the rows it keeps,
including extra columns. The last stage adds `shard` and `slot`. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watchlake.llm.decontamination import decontaminate
from watchlake.llm.mixing import mix_documents
from watchlake.llm.near_duplicates import remove_near_duplicates
from watchlake.llm.quality_classifier import filter_by_quality, train_quality_model
from watchlake.llm.sharding import assign_shards, link_shared_paragraphs, with_shards
from watchlake.llm.tables import read_table
from watchlake.llm.token_counts import TokenCounter
from watchlake.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on `docs` and drop rejected, null and zero-word texts."""
    return filter_by_quality(docs, train_quality_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (80% five-word shingle similarity).

    Duplicate rows are kept once. Rows with no words or a null id never match other rows.
    """
    return remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with 5% or more of their words in benchmark passages; keep null texts."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 60% of tokens, upweighting rare sources, languages and topics (null is a category)."""
    return mix_documents(docs, TokenCounter())


def shard_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign documents to eight balanced shards, co-locating those that share a paragraph.

    This reduces leakage when a shard is held out. Rows with the same id share a shard and slot.
    """
    return with_shards(docs, assign_shards(docs, link_shared_paragraphs(docs)))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("sharding", shard_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
