"""Convert between a landing directory and a table of lines: ``file_path``, ``line_no`` and ``line_text``."""

from __future__ import annotations

from pathlib import PurePosixPath
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    instr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_replace,
    substr,
    trim,
    when,
)

from cartlake.functions.parsing import decode_uri
from cartlake.operators.joins import skew_join
from cartlake.operators.ordered import add_preceding_sums
from cartlake.session import map_concurrently, shuffle_partitions
from cartlake.sources.files import STAGING, FileSystem
from cartlake.sources.scratch import materialize

SCHEMA = "file_path string, line_no long, line_text string"
LINES_PER_RUN = 100_000

# Placeholder for a missing or blank header; without it, a CSV reader would skip the first data line.
_NO_HEADER = "no header"


def read_landing(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read and number the lines of every file under ``landing_dir``. A multi-part drop is read as one file.

    Line numbers are derived from per-split line counts and offsets, so only one row per input
    split needs to be sorted.
    """
    root = FileSystem(spark, landing_dir).absolute(landing_dir)
    path = decode_uri(col("_metadata.file_path"))
    lines_df = spark.read.text(landing_dir, recursiveFileLookup=True).select(
        substr(path, instr(path, f"{root}/") + len(root) + 1).alias("part"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("position"),
        col("value").alias("line_text"),
    )
    splits_df = materialize(
        lines_df.groupBy("part", "split")
        .agg(F.min("position").alias("start"), count("*").alias("lines"))
        .withColumn("file_path", regexp_replace("part", r"(?<=\.csv)/[^/]*\z", ""))
    )
    header_count = (col("split") == 0).cast("int")
    offsets_df = add_preceding_sums(
        splits_df,
        ["file_path"],
        ["part", "split"],
        above=col("lines") - header_count,
        parts=header_count,
    )
    index_in_split = col("position") - col("start") - header_count
    line_no = when(index_in_split >= 0, col("above") + index_in_split + 2).when(
        col("parts") == 0, 1
    )
    numbered_df = skew_join(lines_df, offsets_df, ["part", "split"]).withColumn(
        "line_no", line_no
    )
    return numbered_df.filter(isnotnull("line_no")).select(
        "file_path", "line_no", "line_text"
    )


def restore_landing(
    lines_df: DataFrame, landing_dir: str, lines_per_run: int = LINES_PER_RUN
) -> None:
    """Write ``lines_df`` as CSV drops under ``landing_dir``, publishing each drop atomically.

    Each drop is a directory of part files, each with a header. Chunks of ``lines_per_run`` lines are
    distributed across tasks, so a large file is written, and later read, in parallel.
    """
    spark = lines_df.sparkSession
    num_tasks = shuffle_partitions(spark)
    task_id = pmod(
        F.hash("file_path") + floor(col("line_no") / lines_per_run), num_tasks
    ).cast("int")
    assigned_df = lines_df.select(
        "file_path", task_id.alias("task"), "line_no", "line_text"
    )
    headers_df = lines_df.filter(
        (col("line_no") == 1) & (trim("line_text") != "")
    ).select("file_path", "line_text")
    task_headers_df = (
        assigned_df.select("file_path", "task")
        .distinct()
        .join(headers_df, "file_path", "left")
    )
    sorted_df = (
        assigned_df.filter(col("line_no") > 1)
        .unionByName(
            task_headers_df.fillna({"line_text": _NO_HEADER}).withColumn(
                "line_no", lit(1)
            )
        )
        .repartitionById(num_tasks, "task")
        .sortWithinPartitions("file_path", "line_no")
        .select("file_path", "line_text")
    )
    fs = FileSystem(spark, landing_dir)
    with fs.temporary_folder(f"{landing_dir}/{STAGING}") as staging_dir:
        sorted_df.write.partitionBy("file_path").option("maxRecordsPerFile", 0).text(
            f"{staging_dir}/drops"
        )
        drop_paths = {
            name: _parse_drop_path(name)
            for name in fs.names(f"{staging_dir}/drops/file_path=*")
        }
        map_concurrently(
            spark,
            lambda name: fs.move(
                f"{staging_dir}/drops/{name}", f"{landing_dir}/{drop_paths[name]}"
            ),
            drop_paths,
        )


def _parse_drop_path(partition_dir: str) -> PurePosixPath:
    """Decode a drop's relative path from the name of its Spark partition directory."""
    path = PurePosixPath(unquote(partition_dir.removeprefix("file_path=")))
    if path.is_absolute() or ".." in path.parts:
        raise ValueError(f"{path} lies outside the landing folder")
    return path
