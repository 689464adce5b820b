"""Tests for the warehouse command-line interface."""

from __future__ import annotations

import pytest
from watchlake.cli import main


def test_missing_warehouse_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No warehouse"):
        main(["sql", str(tmp_path), "SELECT 1"])


def test_unknown_query_is_rejected(capsys):
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "anywhere"])
    assert "invalid choice" in capsys.readouterr().err
