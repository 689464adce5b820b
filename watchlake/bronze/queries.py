"""Predefined bronze jobs that run on a directory of input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from watchlake.defaults import CUTOFF_DATE
from watchlake.layers import Layer
from watchlake.model import Model
from watchlake.sources.inputs import RAW_TABLES, read_deliveries
