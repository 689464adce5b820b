"""Predefined queries that apply each corpus operator to a full table in an input directory."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession

from watchlake.llm import mixing, quality_rules, sharding
from watchlake.llm.decontamination import detect_contamination
from watchlake.llm.html_extraction import extract_main_texts
from watchlake.llm.minhash import SimilarityConfig
from watchlake.llm.near_duplicates import find_near_duplicate_groups
from watchlake.llm.page_archive import archive_pages, read_archived_pages
from watchlake.llm.pseudonyms import build_pseudonym_edits, pseudonymise
from watchlake.llm.quality_classifier import score_documents, train_quality_model
from watchlake.llm.tables import read_table
from watchlake.llm.token_counts import TokenCounter, apply_edits, count_tokens
from watchlake.scratch import materialize, scratch_folder

# Spark redacts a config value from its logs if the key contains "secret".
SECRET_CONF_KEY = "spark.watchlake.pseudonyms.secret"
_DEMO_KEY = "a public key, fit only for trying things out"


def document_token_counts(
    spark: SparkSession, input_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Count each document's tokens before and after pseudonymisation."""
    counter = TokenCounter(vocabulary_path)
    token_state = count_tokens(read_table(spark, input_dir, "documents"), counter)
    return apply_edits(
        token_state, build_pseudonym_edits(spark, _get_pseudonym_key(spark)), counter
    ).selectExpr(
        "doc_id",
        "n_tokens_before AS n_tokens",
        "n_applied AS n_edits",
        "n_tokens AS n_tokens_edited",
        "reencoded_chars",
    )


def document_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document with a classifier trained on weak labels from the same corpus."""
    docs = read_table(spark, input_dir, "documents")
    return score_documents(docs, train_quality_model(docs))


def benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and summarise the matching items."""
    docs, benchmark = (
        read_table(spark, input_dir, name) for name in ("documents", "benchmark")
    )
    return detect_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def page_archive_round_trip(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write all pages to a WARC archive and read them back."""
    archive_dir = scratch_folder(spark, "archive")
    archive_pages(read_table(spark, input_dir, "pages"), archive_dir)
    return read_archived_pages(spark, archive_dir)


def quality_rule_ledger(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's metrics, failed rules, and base and current policy decisions."""
    docs = read_table(spark, input_dir, "documents")
    ledger = quality_rules.write_ledger(docs, scratch_folder(spark, "ledger"))
    return quality_rules.apply_policy(ledger).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        f"NOT {quality_rules.BASE_POLICY.keeps()} AS base_failed",
        "kept",
        "failure_bits",
        "policy_version",
    )


def pseudonymised_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pseudonymise each document's personal data using the key set in `SECRET_CONF_KEY`."""
    pseudonymised_docs = pseudonymise(
        read_table(spark, input_dir, "documents"), _get_pseudonym_key(spark)
    )
    kinds_expr = "array_join(sort_array(array_distinct(spans.kind)), ',') AS kinds"
    return pseudonymised_docs.selectExpr(
        "doc_id", "text", "size(spans) AS n_replaced", kinds_expr
    )


def near_duplicate_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and an 85% similarity threshold."""
    docs = read_table(spark, input_dir, "documents")
    return find_near_duplicate_groups(
        docs, SimilarityConfig(shingle_words=3, percent=85)
    )


def source_mixture(
    spark: SparkSession, input_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Return each document's sampling probability and decision, upweighting rare labels."""
    docs = read_table(spark, input_dir, "documents").select(
        "doc_id", "text", "source", "lang"
    )
    profile = materialize(
        mixing.profile_documents(docs, TokenCounter(vocabulary_path)).drop("text"),
        "profile",
    )
    mixture = mixing.fit_mixture(profile, mixing.compute_tempered_targets(profile))
    return mixing.flag_sampled_rows(profile, mixture).drop("draw")


def page_main_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract each page's main text from the consensus HTML container for its host."""
    return extract_main_texts(read_table(spark, input_dir, "pages"))


def document_shards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by row count, co-locating identical texts.

    Assignment depends on links as well as IDs, so `grown_shard` (the assignment with nine shards)
    is unknown and set to null.
    """
    docs = read_table(spark, input_dir, "documents")
    assignments = sharding.assign_shards(docs, sharding.link_identical_texts(docs))
    manifest = docs.selectExpr(
        "doc_id",
        "octet_length(coalesce(text, '')) + 1L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
    )
    return sharding.with_shards(manifest, assignments).selectExpr(
        "*", "int(NULL) AS grown_shard"
    )


def _get_pseudonym_key(spark: SparkSession) -> bytes:
    key = spark.conf.get(SECRET_CONF_KEY, None)
    if key is None:
        warnings.warn(
            f"{SECRET_CONF_KEY} is unset, so anyone can undo the pseudonyms",
            stacklevel=3,
        )
    return (_DEMO_KEY if key is None else key).encode()
