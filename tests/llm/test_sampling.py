from __future__ import annotations

import pytest
from pyspark.sql.functions import xxhash64

from cartlake.llm.sampling import bounded_sample
from tests.helpers import values


@pytest.mark.parametrize("count", [0, 30, 100_000])
def test_bounded_sample_selects_rows_with_lowest_hashes(spark, count):
    df = spark.range(count)
    assert values(bounded_sample(df, 50, "id")) == values(
        df.orderBy(xxhash64("id")).limit(50)
    )
