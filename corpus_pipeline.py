"""Build a token store from raw documents: quality filtering, deduplication, decontamination, mixing, tokenization.

Each stage takes a SparkSession, the previous stage's output documents, and the corpus directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cartlake.llm.decontamination import drop_contaminated
from cartlake.llm.jaccard_join import drop_near_duplicates
from cartlake.llm.quality_rules import drop_low_quality
from cartlake.llm.queries import read_table, standard_mixture, token_store_report
from cartlake.sources.scratch import materialize, scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass all quality rules."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, using five-word shingles and a Jaccard threshold of 0.8."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the standard data mixture."""
    return standard_mixture(docs).documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token store under ``spark.checkpoint.dir``; return its receipt, which names the ``store``."""
    store_dir = scratch_folder(spark, "tokens")
    return token_store_report(docs, store_dir).withColumn("store", lit(store_dir))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix),
    ("token_ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
