"""Streaming jobs exposed as named queries over a shop data directory.

Each query replays the shop's history in several batches, stops the job after each batch, and returns
the job's final output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlake.config import TableKind
from cartlake.plans import fact_loads, star
from cartlake.shop import BRONZE, DIMENSIONS, FACTS, Shop
from cartlake.sources.scratch import scratch_folder
from cartlake.streaming import payments, revenue
