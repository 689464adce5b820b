"""Tests that streams match batch results regardless of input batching, order or interruptions."""

from __future__ import annotations

import random

import pytest
from tests.support import write_landing_file
from watchlake.model import Model
from watchlake.streaming.advertising import HourlyCtrStream


@pytest.fixture(scope="module")
def model(spark, awkward_dir):
    return Model(spark, awkward_dir).sharing("users", "content")


def test_micro_batches_enable_aqe_for_skew_handling(spark, tmp_path):
    aqe_settings = []

    class SpyStream(HourlyCtrStream):
        def absorb(self, batch_df, batch_id):
            aqe_settings.append(
                batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
            )

    write_landing_file(
        tmp_path / "landing", "raw_ad_impressions", [{"raw_impression_id": 1}]
    )
    SpyStream(spark, str(tmp_path / "job")).catch_up(str(tmp_path / "landing"))
    assert aqe_settings == ["true"]
