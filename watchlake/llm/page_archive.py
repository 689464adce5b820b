"""Write web pages to a WARC archive with payload deduplication, and list an archive's records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watchlake.llm.warc_source import read_warc, write_warc
from watchlake.operators.frames import exprs
from watchlake.operators.joins import skew_join
from watchlake.scratch import materialize, temporary_scratch

# A revisit reference takes about this many bytes, so smaller payloads are cheaper to store again.
MIN_DEDUP_BYTES = 100

# The standard WARC profile URI for revisits with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def archive_pages(
    pages: DataFrame, path: str, min_dedup_bytes: int = MIN_DEDUP_BYTES
) -> None:
    """Write one WARC record per row, with `html` as its UTF-8 payload (empty if null).

    Identical payloads of at least `min_dedup_bytes` are deduplicated: the smallest `page_id` gets a
    response record and the others get revisit records. Rows tied for the smallest id and rows with
    a null id are all responses. A null `url` omits the target URI. Duplicates are detected by
    digest alone.
    """
    payloads = pages.selectExpr(
        "page_id", "url", "binary(coalesce(html, '')) AS payload"
    )
    payloads = payloads.selectExpr("*", "sha2(payload, 256) AS digest")
    originals = (
        payloads.filter(f"length(payload) >= {min_dedup_bytes}")
        .groupBy("digest")
        .agg(*exprs("min(page_id) AS original", "max(page_id) AS last_copy"))
        .filter("original < last_copy")
    )
    with temporary_scratch():
        flagged_pages = payloads.join(
            materialize(originals, "originals"), "digest", "left"
        )
        flagged_pages = flagged_pages.selectExpr(
            "*", "(page_id > original) IS TRUE AS is_revisit"
        )
        write_warc(_build_warc_records(flagged_pages), path)


def read_archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per response or revisit record in the archive.

    Columns are `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to` and `url`.
    Sizes and SHA-256 digests are computed from the stored payloads, not read from headers. A revisit
    inherits them from the response it refers to, or gets nulls if that response is missing.
    """
    page_exprs = [
        "bigint(headers['page-id']) AS page_id",
        "record_type",
        "target_uri AS url",
    ]
    payload_exprs = [
        "bigint(length(payload)) AS payload_bytes",
        "sha2(payload, 256) AS payload_digest",
    ]
    responses = read_warc(spark, path, "record_type = 'response'")
    responses = materialize(
        responses.selectExpr(*page_exprs, *payload_exprs, "record_id"), "responses"
    )
    targets = responses.selectExpr(
        "record_id", "page_id AS refers_to", "payload_bytes", "payload_digest"
    )
    revisits = read_warc(spark, path, "record_type = 'revisit'", payloads=False)
    revisits = revisits.selectExpr(*page_exprs, "refers_to AS record_id")
    return responses.unionByName(
        skew_join(revisits, targets.distinct(), ["record_id"], "left"),
        allowMissingColumns=True,
    ).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def _build_warc_records(pages: DataFrame) -> DataFrame:
    profile_expr = f"IF(is_revisit, '{_REVISIT_PROFILE}', NULL)"
    http_headers = "'Content-Type', 'text/html; charset=utf-8', 'Content-Length'"
    return pages.selectExpr(
        "IF(is_revisit, 'revisit', 'response') AS record_type",
        f"{_build_record_id('page_id')} AS record_id",
        "url AS target_uri",
        f"IF(is_revisit, {_build_record_id('original')}, NULL) AS refers_to",
        "concat('sha256:', digest) AS payload_digest",
        f"map('Page-ID', string(page_id), 'WARC-Profile', {profile_expr}) AS headers",
        "200 AS http_status",
        f"map({http_headers}, string(length(payload))) AS http_headers",
        "IF(is_revisit, NULL, payload) AS payload",
    )


def _build_record_id(page_id_column: str) -> str:
    """Return a SQL expression for a UUID derived from the page id and payload digest.

    The UUID is deterministic so that a revisit can compute the record id of its target.
    """
    pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    replacement = "<urn:uuid:$1-$2-8$3-8$4-$5>"
    hash_input = f"concat_ws(' ', string({page_id_column}), digest)"
    return f"regexp_replace(md5({hash_input}), '{pattern}', '{replacement}')"
