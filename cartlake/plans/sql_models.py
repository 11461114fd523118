"""Gold tables defined in Spark SQL in the configuration's ``models`` section."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cartlake.config import Model
from cartlake.operators.merge import merge_by_key
from cartlake.sources.tables import Table


def build_model(
    spark: SparkSession,
    model: Model,
    sources: Mapping[str, DataFrame],
    gold_path: str,
    *,
    full_refresh: bool = False,
) -> Table:
    """Run a model's query on ``sources`` and overwrite or upsert its table under ``gold_path``."""
    table = Table(spark, f"{gold_path}/{model.name}")
    df = spark.sql(model.sql, **sources)
    if full_refresh or model.unique_key is None or not table.exists:
        table.replace(df)
        return table
    if model.high_water is not None:
        high_water_mark = (
            table.read().agg(F.max(model.high_water).cast("string")).first()[0]
        )
        if high_water_mark is not None:
            df = df.filter(
                col(model.high_water)
                > lit(high_water_mark).cast(df.schema[model.high_water].dataType)
            )
    merge_by_key(table, df, model.unique_key)
    return table
