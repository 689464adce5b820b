"""Extract the main text of web pages using a per-host consensus on the content container.

A single page is unreliable, as its article may be shorter than an unmarked sidebar, but pages on
the same host share templates. Each page votes for the tag-and-class path of its best container,
Spark aggregates the votes per host, and a second pass extracts text at the host's consensus path.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchlake.llm.page_outline import Outline
from watchlake.llm.workers import make_text_udf
from watchlake.operators.frames import exprs
from watchlake.operators.joins import skew_join
from watchlake.scratch import materialize

# Share of a host's votes a path needs to qualify. Allows up to five per host, one per template.
MIN_VOTE_SHARE = 0.2
MIN_VOTES = 2

_HOST = r"nullif(lower(regexp_extract(url, r'^\s*(?:[\w+.-]*:?//)?(?:[^/?#@]*@)?([^/?#:]*)')), '')"


def host_paths(pages: DataFrame) -> DataFrame:
    """Return each `host` with its consensus `paths`, sorted by votes descending, then by name.

    Pages with no prose or no host don't vote. Votes are partially aggregated within each task, so
    hot hosts don't cause skew.
    """
    best_path_udf = make_text_udf(pages.sparkSession, "string", _find_best_paths)
    votes = pages.select(F.expr(_HOST), F.explode(F.array(best_path_udf("html")))).toDF(
        "host", "path"
    )
    vote_counts = materialize(votes.dropna().groupBy("host", "path").count(), "votes")
    host_totals = vote_counts.groupBy("host").agg(*exprs("sum(count) AS turnout"))
    return (
        skew_join(vote_counts, host_totals, ["host"])
        .filter(f"count >= greatest({MIN_VOTES}, {MIN_VOTE_SHARE} * turnout)")
        .groupBy("host")
        .agg(*exprs("sort_array(collect_list(struct(-count, path))).path AS paths"))
    )


def extract_main_texts(pages: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Return `page_id`, `url`, `text`, `n_chars`, `path` and `by_consensus` per input row.

    The text contains the article's blocks in document order, one per line, with HTML entities
    decoded and whitespace collapsed. Menus, headers, footers, sidebars, notices, ads, forms and
    comments are removed. A page that matches none of its host's paths, or has no host, falls back
    to its own best container. Null or empty HTML yields empty text. Duplicate rows each vote and
    are all returned. Pass `paths` to reuse the stored `host_paths` output of an earlier crawl.
    """
    paths = materialize(host_paths(pages), "host_paths") if paths is None else paths
    extract_udf = make_text_udf(
        pages.sparkSession,
        "struct<text: string, path: string, by_consensus: boolean>",
        _extract_batch,
    )
    return (
        pages.selectExpr("page_id", "url", "html", f"{_HOST} AS host")
        .join(paths, "host", "left")
        .select("page_id", "url", F.inline(F.array(extract_udf("html", "paths"))))
        .withColumn("n_chars", F.length("text").cast("bigint"))
        .select("page_id", "url", "text", "n_chars", "path", "by_consensus")
    )


def _find_best_paths(pages: pa.Array) -> list[str | None]:
    return [(best := Outline(html).best()) and best.path for html in pages.to_pylist()]


def _extract_batch(pages: pa.Array, paths: pa.Array) -> list[tuple]:
    return list(map(_extract, pages.to_pylist(), paths.to_pylist()))


def _extract(html: str | None, paths: list[str] | None) -> tuple[str, str | None, bool]:
    outline = Outline(html)
    best = outline.best()
    matches_consensus = best is not None and best.path in (paths or ())
    consensus = (
        best
        if matches_consensus
        else next(filter(None, map(outline.at, paths or ())), None)
    )
    container = consensus or best
    return (
        (outline.text(container), container.path, consensus is not None)
        if container
        else ("", None, False)
    )
