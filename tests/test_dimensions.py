"""Tests for dimension table options."""

from __future__ import annotations

from datetime import date

import pytest

from tests.support import create_input_df, collect_normalized_rows
from watchlake.gold import dimensions
from watchlake.model import Model


@pytest.mark.parametrize(
    "padded, names",
    [(True, ("December ", "Monday   ")), (False, ("December", "Monday"))],
)
def test_last_monday_of_2024_is_in_iso_week_one(spark, padded, names):
    day = date(2024, 12, 30)
    calendar = dimensions.dim_date(spark, day, day, padded)
    assert collect_normalized_rows(
        calendar.select("year", "week", "month_name", "day_name")
    ) == [(2024, 1, *names)]


@pytest.mark.parametrize(
    "collation, genres",
    [("UTF8_BINARY", "Zouk, pop, Ópera"), ("UNICODE", "Ópera, pop, Zouk")],
)
def test_genres_sort_by_configured_collation(spark, collation, genres):
    row = {"content_id": "c", "titulo": "", "tipo": "music", "genero": "pop,Zouk,Ópera"}
    catalog = create_input_df(spark, "raw_catalog_data", [{"raw_catalog_id": 1, **row}])
    model = Model(spark, given={"raw_catalog_data": catalog})
    content = dimensions.dim_content(
        model["content"], model["content_genres"], model["content_artists"], collation
    ).select("genres_list", "primary_genre")
    assert content.dtypes == [("genres_list", "string"), ("primary_genre", "string")]
    assert collect_normalized_rows(content) == [(genres, genres.partition(",")[0])]
