"""Silver transformations for content, genres and artists."""

from __future__ import annotations

from pyspark.sql import DataFrame

from watchlake.functions import readings
from watchlake.functions.text import folded, split_distinct
from watchlake.operators.frames import exprs
from watchlake.operators.substrings import find_substring_matches
from watchlake.silver import screens

_EXPLODE_GENRES = f"explode({split_distinct('genero')}) AS genre_name"
_EXPLODE_ARTISTS = f"explode({split_distinct('director_artista')}) AS artist_name"

# Roles use the raw, case-sensitive type: 'Video' yields video content but no director role.
_IS_VIDEO = "tipo <=> 'video'"


def content(catalog: DataFrame) -> DataFrame:
    """Return one content item per valid catalog row, without deduplicating by content ID."""
    return screens.CATALOG.accepted(catalog).selectExpr(
        "raw_catalog_id AS content_key",
        "content_id AS source_content_id",
        "trim(titulo) AS title",
        f"{folded('tipo')} AS content_type",
        "release_year",
        f"{readings.duration('duracion').value} AS duration_minutes",
        "trim(descripcion) AS description",
    )


def genres(catalog: DataFrame) -> DataFrame:
    """Return the distinct genres across all catalog rows."""
    return catalog.selectExpr(_EXPLODE_GENRES).distinct()


def artists(catalog: DataFrame) -> DataFrame:
    """Return all credited names, classifying any substring of a video's credits as a director.

    Names contain no commas, so a match cannot span entries in a credits list. Names credited
    directly on a video skip the substring search.
    """
    artist_names = (
        catalog.selectExpr("tipo", _EXPLODE_ARTISTS)
        .groupBy("artist_name")
        .agg(*exprs(f"bool_or({_IS_VIDEO}) AS directs"))
    )
    substring_matches = find_substring_matches(
        artist_names.filter("NOT directs").drop("directs"),
        artist_names.filter("directs").drop("directs"),
    ).selectExpr("artist_name", "true AS enclosed")
    return artist_names.join(substring_matches, "artist_name", "left").selectExpr(
        "artist_name", "IF(directs OR enclosed, 'director', 'artista') AS role_type"
    )


def content_genres(catalog: DataFrame, content: DataFrame) -> DataFrame:
    return _build_bridge_rows(
        catalog.selectExpr("content_id", _EXPLODE_GENRES), content
    )


def content_artists(catalog: DataFrame, content: DataFrame) -> DataFrame:
    role_expr = f"IF({_IS_VIDEO}, 'Director', 'Artista') AS role_description"
    return _build_bridge_rows(
        catalog.selectExpr("content_id", _EXPLODE_ARTISTS, role_expr), content
    )


def _build_bridge_rows(attributes: DataFrame, content: DataFrame) -> DataFrame:
    """Join content by source ID to the attributes of all catalog rows, including rejected rows.

    Deduplicate before the join; otherwise an ID that appears n times would produce n * n rows.
    """
    distinct_attributes = attributes.withColumnRenamed(
        "content_id", "source_content_id"
    ).distinct()
    return (
        content.selectExpr("content_key", "source_content_id")
        .join(distinct_attributes, "source_content_id")
        .selectExpr("content_key", *attributes.columns[1:], "source_content_id")
    )
