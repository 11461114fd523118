"""Customer dimensions that preserve history a full rebuild would lose."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import isnotnull, lag, lead, lit, row_number, struct

from cartlake.config import DEFAULT_CONFIG, Config, TableKind
from cartlake.operators.as_of import join_as_of
from cartlake.operators.cleaning import UNKNOWN_TEXT
from cartlake.operators.dedup import dedup_by_key
from cartlake.operators.joins import anti_join, union_by_name
from cartlake.operators.keys import KeySet
from cartlake.operators.merge import merge_by_key, read_rows_by_key
from cartlake.plans import silver
from cartlake.sources.deliveries import DropBatch
from cartlake.sources.scratch import materialize
from cartlake.sources.tables import DatedTable, Table

TRACKED_COLUMNS = ("full_name", "email", "join_date")


def history_table(spark: SparkSession, gold: str) -> DatedTable:
    """Return the customer history table.

    It is partitioned by ``valid_from``, so a new version rewrites only the previous version's partition.
    """
    return DatedTable(spark, f"{gold}/customer_history", "valid_from")


def merge_history(
    table: DatedTable, bronze_df: DataFrame, config: Config = DEFAULT_CONFIG
) -> None:
    """Merge bronze customers into an SCD Type 2 table, regardless of arrival order or batching.

    A new version starts when a tracked column differs from the previous drop, and is valid until
    ``valid_to`` (exclusive). A late-arriving drop can split or merge versions, so a snapshot of each
    customer per drop is kept in an auxiliary table. The history of the customers in new drops is
    rebuilt from those snapshots, and only changed versions are written.
    """
    batch = DropBatch.new_to(table, bronze_df)
    spec = config.silver(TableKind.DIMENSION)["customers"]
    if table.exists and not batch.checksums:
        return
    snapshot_table = DatedTable(table.spark, f"{table.path}/_sightings", "drop_date")
    incoming_df = silver.normalize_versions(
        spec, batch.rows().filter(isnotnull("customer_id"))
    ).drop("ingestion_timestamp")
    # Snapshots are deduplicated on read, so a run interrupted after this append is safe to retry.
    staged = snapshot_table.stage(dedup_by_key(incoming_df, "customer_id", "drop_date"))
    snapshot_table.publish(staged)
    customer_keys = KeySet.of(snapshot_table.read_staged(staged), "customer_id")
    versions_df = _build_versions(
        dedup_by_key(
            customer_keys.find(snapshot_table.read()), "customer_id", "drop_date"
        )
    )
    if not table.partitions:
        table.replace(versions_df, batch.notes(table))
        return
    versions_df = materialize(versions_df)
    key_columns = ("customer_id", "version_no")
    diff_df = (
        union_by_name([versions_df, read_rows_by_key(table, customer_keys)])
        .groupBy(*versions_df.columns)
        .count()
        .filter("count = 1")
    )
    changed_keys = KeySet.stored(diff_df, *key_columns)
    merge_by_key(
        table,
        changed_keys.keep(versions_df),
        *key_columns,
        scope=changed_keys,
        notes=batch.notes(table),
    )


def _build_versions(snapshots_df: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions from customer snapshots.

    The input has one row per customer and drop date, so the number of dates bounds each window partition.
    """
    cleaned_df = (
        silver.RULES["customers"]
        .finish(snapshots_df)
        .withColumnRenamed("drop_date", "valid_from")
    )
    window = Window.partitionBy("customer_id").orderBy("valid_from")
    tracked_values = struct(*TRACKED_COLUMNS)
    valid_to = lead("valid_from").over(window)
    changes_df = cleaned_df.withColumn(
        "is_new", ~tracked_values.eqNullSafe(lag(tracked_values).over(window))
    ).filter("is_new")
    return changes_df.select(
        "customer_id",
        row_number().over(window).alias("version_no"),
        *TRACKED_COLUMNS,
        "valid_from",
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def with_customer_as_of(orders_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """As-of join each order to the customer version valid on its order date, with nulls if none existed yet."""
    return join_as_of(
        orders_df,
        history_df.drop("valid_to"),
        "customer_id",
        "order_date",
        "valid_from",
    )


def customer_dimension_table(spark: SparkSession, gold: str) -> Table:
    """Return the dimension table maintained by :func:`merge_with_inferred_members`."""
    return Table(spark, f"{gold}/customer_members")


def merge_with_inferred_members(
    table: Table, customers_df: DataFrame, orders_df: DataFrame
) -> None:
    """Upsert silver customers and add an inferred member for each unknown customer referenced by an order.

    This gives every order a matching dimension row. ``is_inferred`` flags an inferred member, and
    ``was_inferred`` stays true after the real record replaces it. No rows are deleted.
    """
    flags = [lit(False).alias("is_inferred"), lit(False).alias("was_inferred")]
    members_df = customers_df.select("customer_id", *TRACKED_COLUMNS, *flags)
    existing_df = table.read_or_empty(members_df.schema)
    known_ids_df = union_by_name(
        df.select("customer_id") for df in (members_df, existing_df)
    )
    inferred_df = anti_join(
        orders_df.select("customer_id").distinct(), known_ids_df, "customer_id"
    ).withColumns(
        {
            "full_name": lit(UNKNOWN_TEXT),
            "email": lit(UNKNOWN_TEXT.lower()),
            "is_inferred": lit(True),
            "was_inferred": lit(True),
        }
    )
    previously_inferred_df = existing_df.filter("was_inferred").select(
        "customer_id", "was_inferred"
    )
    members_df = (
        members_df.drop("was_inferred")
        .join(previously_inferred_df, "customer_id", "left")
        .fillna({"was_inferred": False})
    )
    merge_by_key(table, union_by_name([members_df, inferred_df]), "customer_id")
