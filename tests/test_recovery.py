"""Test that results are unchanged when recomputed after executor loss."""

from __future__ import annotations

import pytest

from cartlake.catalog import QUERIES
from tests.helpers import assert_same_rows


def simulate_executor_loss(spark):
    """Drop all shuffle output and cached blocks to simulate losing every executor."""
    spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker().removeOutputsOnExecutor(
        spark.conf.get("spark.executor.id")
    )
    for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)


# These queries use sampling, range partitioning or iteration, so a retry could change their results.
@pytest.mark.parametrize(
    "query", ["join_payments", "payment_allocation", "customer_identity_clusters"]
)
def test_result_is_unchanged_after_executor_loss(cramped, awkward_shop, query):
    df = QUERIES[query](cramped, awkward_shop)
    expected = df.toArrow()
    simulate_executor_loss(cramped)
    assert expected.num_rows
    assert_same_rows(df.toArrow(), expected)
