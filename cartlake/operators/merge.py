"""Key-based merge and upsert operations on stored tables.

Each operation scans the key column within the batch's key ranges, reads full rows only where a key
matches, and rewrites only the partitions with updated or deleted rows. The result is committed
atomically, so an interrupted run is safe to retry.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    expr,
    lit,
    shiftleft,
    shiftright,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from cartlake.operators.cleaning import select_columns
from cartlake.operators.joins import is_broadcastable, union_by_name
from cartlake.operators.keys import KeySet, broadcast_capacity
from cartlake.session import run_concurrently
from cartlake.sources.scratch import (
    create_local_dataframe,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    materialize_parts,
    scratch_folder,
)
from cartlake.sources.tables import CommitMetadata, StagedWrite, Table

# Groups of table partitions, each paired with the keys matched in that group.
PartitionMatches = list[tuple[list[str], KeySet]]


def merge_by_key(
    table: Table,
    source_df: DataFrame,
    *keys: str,
    scope: KeySet | None = None,
    notes: CommitMetadata | None = None,
    arranged: bool = False,
) -> int:
    """Upsert ``source_df``, replacing all existing rows with matching keys, and return the source row count.

    Keys need not be unique on either side. The table is created if it does not exist. ``scope``, if given,
    must contain every key in ``source_df``; any additional keys in it are deleted from the table.
    For ``arranged``, see :meth:`Table.stage`.
    """

    def stage_source() -> StagedWrite:
        return table.stage(source_df, arranged=arranged)

    if not table.partitions:
        added = stage_source()
        affected_partitions = []
        retained = []
    elif scope is None:
        added = stage_source()
        source_keys = KeySet.counted(
            select_columns(table.read_staged(added), *keys).distinct(), added.row_count
        )
        affected_partitions, retained = (
            _stage_without_keys(table, source_keys) if added.row_count else ([], [])
        )
    else:
        added, (affected_partitions, retained) = run_concurrently(
            table.spark, stage_source, lambda: _stage_without_keys(table, scope)
        )
    if added.row_count or affected_partitions or notes or not table.exists:
        table.publish(added, *retained, dropping=affected_partitions, notes=notes)
    return added.row_count


def read_rows_by_key(table: Table, keys: KeySet) -> DataFrame:
    """Read the rows of ``table`` whose key is in ``keys``."""
    df = table.read()
    if is_broadcastable(df):
        return keys.keep(df)
    if keys.is_broadcast:
        return keys.find(table.read(table.partitions_of(keys.find(df))))
    matched_dfs = [
        materialize(group_keys.keep(table.read(group)))
        for group, group_keys in _find_matching_partitions(table, keys)
    ]
    return union_by_name([table.read([]), *matched_dfs])


def compute_change_feed(
    before: DataFrame, after: DataFrame, *keys: str, ignoring: Collection[str] = ()
) -> DataFrame:
    """Return the keys whose rows changed, with ``change_type``, ``rows_before`` and ``rows_after``.

    Rows are compared by value with null-safe equality, excluding the columns in ``ignoring``. Each row is
    reduced to a 128-bit hash on the map side, so only per-key sums are shuffled, regardless of row width.
    """
    tagged_df = union_by_name(
        [before.withColumn("_side", lit(-1)), after.withColumn("_side", lit(1))]
    )
    compared_fields = [
        tagged_df.schema[name] for name in before.columns if name not in ignoring
    ]
    side = col("_side")
    hashes = {f"_hash{seed}": _row_hash(compared_fields, seed) for seed in (0, 1)}
    # Summing 32-bit words avoids overflow and, unlike XOR, does not cancel out duplicate rows.
    words = [
        word
        for name in hashes
        for word in (shiftright(name, 32), shiftright(shiftleft(name, 32), 32))
    ]
    diff_df = (
        tagged_df.withColumns(hashes)
        .groupBy(*keys)
        .agg(
            count_if(side < 0).alias("rows_before"),
            count_if(side > 0).alias("rows_after"),
            reduce(or_, [F.sum(side * word) != 0 for word in words]).alias("differs"),
        )
    )
    change_type = (
        when(col("rows_before") == 0, "insert")
        .when(col("rows_after") == 0, "delete")
        .otherwise("update")
    )
    return diff_df.filter("differs").select(
        *keys, change_type.alias("change_type"), "rows_before", "rows_after"
    )


def restate(
    table: Table,
    scope: KeySet,
    source_df: DataFrame,
    ignoring: Collection[str] = (),
    notes: CommitMetadata | None = None,
    *,
    arranged: bool = False,
) -> DataFrame:
    """Replace the rows for the keys in ``scope`` with those in ``source_df`` and return the change feed.

    ``scope`` must have one column and contain every key in ``source_df``, which is read twice. Unchanged
    keys keep their existing rows. If ``arranged`` is set (see :meth:`Table.stage`), the source is computed
    once and written without an additional shuffle. See :func:`compute_change_feed` for the output columns.
    """
    (key,) = scope.rows.columns
    if arranged:
        staging_table = Table(
            table.spark, scratch_folder(table.spark, "fresh"), table.partition_label()
        )
        staging_table.replace(source_df, arranged=True)
        source_df = staging_table.read()
    if scope.is_broadcast or not table.exists:
        existing_df = (
            read_rows_by_key(table, scope)
            if table.exists
            else table.read_or_empty(source_df.schema)
        )
        change_feed = compute_change_feed(
            existing_df, source_df, key, ignoring=ignoring
        )
    else:
        # Filtering the change feed by scope shuffles one narrow row per key; filtering the table would shuffle it all.
        # Materialize the feed first so that Spark cannot push the semi join down to the table.
        change_feed = scope.keep(
            materialize(
                compute_change_feed(
                    scope.near(table.read()), source_df, key, ignoring=ignoring
                )
            )
        )
    change_feed, change_count = materialize_with_count(change_feed)
    changed_keys = KeySet.counted(change_feed.select(key), change_count)
    if change_count and arranged and not changed_keys.is_broadcast:
        matches, (affected_partitions, retained) = run_concurrently(
            table.spark,
            lambda: _find_matching_partitions(staging_table, changed_keys),
            lambda: _stage_without_keys(table, changed_keys),
        )
        added = [
            table.stage(
                keys.keep(staging_table.read(group)), arranged=keys.is_broadcast
            )
            for group, keys in matches
        ]
        table.publish(*added, *retained, dropping=affected_partitions, notes=notes)
    elif change_count or notes:
        merge_by_key(
            table,
            changed_keys.keep(source_df),
            key,
            scope=changed_keys,
            notes=notes,
            arranged=arranged,
        )
    return change_feed


class Upsert:
    """A pending upsert of a batch into a table with unique, non-null keys. Call :meth:`apply` to commit it.

    ``merge_exprs`` has one aggregate per non-key column, combining a key's existing row and batch rows
    into its new row. ``changes`` contains the key, its ``batch_rows`` count, and the structs ``before``
    (null for inserts) and ``after``. ``measured`` holds the values of ``metrics`` computed over ``changes``.
    """

    def __init__(
        self,
        table: Table,
        batch: DataFrame,
        key: str,
        merge_exprs: Sequence[Column],
        **metrics: Column,
    ) -> None:
        self._table = table
        self._key = key
        self._columns = batch.columns
        existing_df = (
            read_rows_by_key(table, KeySet.of(batch, key))
            if table.partitions
            else table.read_or_empty(batch.schema)
        )
        tracking_columns = {
            "_stored": struct(*batch.drop(key).columns),
            "_partition": table.partition_label(),
        }
        changes = (
            union_by_name([batch, existing_df.withColumns(tracking_columns)])
            .groupBy(key)
            .agg(
                expr("count_if(_stored IS NULL) AS batch_rows"),
                expr("max(_partition) AS _partition"),
                expr("max(_stored) AS before"),
                struct(*merge_exprs).alias("after"),
            )
        )
        stale_partition = expr("CASE WHEN before <> after THEN _partition END")
        self.changes, self.measured = materialize_with_metrics(
            changes,
            outdated=count(stale_partition),
            held=_collect_partition_labels(stale_partition),
            **metrics,
        )

    def apply(self, notes: CommitMetadata | None = None) -> None:
        """Write the inserted and updated rows, and commit them with the metadata in ``notes``."""
        table, key = self._table, self._key
        upserts_df = select_columns(
            self.changes.filter("NOT before <=> after").select(key, "after.*"),
            *self._columns,
        )
        updated_keys = self.changes.filter("before <> after").select(key, "_partition")
        matches = _group_partitions_for_broadcast(
            table,
            updated_keys,
            self.measured["outdated"],
            self.measured["held"].split(),
        )
        added, (affected_partitions, retained) = run_concurrently(
            table.spark,
            lambda: table.stage(upserts_df),
            lambda: _stage_unmatched_rows(table, matches),
        )
        table.publish(added, *retained, dropping=affected_partitions, notes=notes)


def _find_matching_partitions(table: Table, keys: KeySet) -> PartitionMatches:
    """Find the partitions that contain any of ``keys``, reading only the key and partitioning columns.

    Most keys in a load are new, so the matched keys can often be broadcast even when the full set cannot.
    """
    if not table.partitions:
        return []
    key_locations = keys.find(table.read()).select(
        *keys.rows.columns, table.partition_label().alias("_partition")
    )
    matched_df, metrics = materialize_with_metrics(
        key_locations.distinct(), held=_collect_partition_labels("_partition")
    )
    return _group_partitions_for_broadcast(
        table, matched_df, metrics["row_count"], metrics["held"].split()
    )


def _group_partitions_for_broadcast(
    table: Table, matched_df: DataFrame, key_count: int, labels: Sequence[str]
) -> PartitionMatches:
    """Group partitions so that each group's matched keys are small enough to broadcast.

    ``matched_df`` contains ``key_count`` keys with their ``_partition`` labels. Broadcasting per group
    avoids shuffling the table regardless of the total key count. Partitions that exceed the broadcast
    capacity on their own go into the first group, which is shuffled.
    """
    keys = matched_df.drop("_partition")
    affected_partitions = table.holding(labels)
    capacity = broadcast_capacity(keys)
    if key_count <= capacity or len(affected_partitions) < 2:
        return (
            [(affected_partitions, KeySet.counted(keys, key_count))]
            if affected_partitions
            else []
        )
    label_counts: dict[str, dict[str, int]] = {
        partition: {} for partition in affected_partitions
    }
    for label, size in matched_df.groupBy("_partition").count().collect():
        for partition in table.holding([label]):
            label_counts[partition][label] = size
    groups, group_sizes = [[], []], [0, 0]
    for partition in affected_partitions:
        size = sum(label_counts[partition].values())
        if size <= capacity < group_sizes[-1] + size:
            groups.append([])
            group_sizes.append(0)
        index = -1 if size <= capacity else 0
        groups[index].append(partition)
        group_sizes[index] += size
    assignments = {
        (label, index)
        for index, group in enumerate(groups)
        for partition in group
        for label in label_counts[partition]
    }
    assignments_df = broadcast(
        create_local_dataframe(
            table.spark, sorted(assignments), "_partition string, _group int"
        )
    )
    key_dfs = materialize_parts(
        matched_df.join(assignments_df, "_partition").drop("_partition"),
        "_group",
        len(groups),
    )
    return [
        (group, KeySet.counted(df, size))
        for group, df, size in zip(groups, key_dfs, group_sizes)
        if group
    ]


def _stage_without_keys(
    table: Table, keys: KeySet
) -> tuple[list[str], list[StagedWrite]]:
    """Return the partitions that contain any of ``keys``, and staged writes of their remaining rows."""
    return _stage_unmatched_rows(table, _find_matching_partitions(table, keys))


def _stage_unmatched_rows(
    table: Table, matches: PartitionMatches
) -> tuple[list[str], list[StagedWrite]]:
    """Return the partitions in ``matches``, and staged writes of their unmatched rows.

    Groups are processed sequentially, so only one broadcast is needed at a time.
    """
    retained = [
        table.stage(keys.omit(table.read(group)), arranged=keys.is_broadcast)
        for group, keys in matches
    ]
    return [partition for group, _ in matches for partition in group], retained


def _row_hash(fields: Sequence[StructField], seed: int) -> Column:
    """Hash ``fields`` with null markers, because Spark's hash skips nulls. Nested nulls are captured via JSON."""

    def build_null_marker(field: StructField) -> Column:
        value = col(f"`{field.name}`")
        return (
            to_json(value)
            if isinstance(field.dataType, StructType | ArrayType)
            else value.isNull()
        )

    return xxhash64(
        lit(seed),
        *map(build_null_marker, fields),
        *[f"`{field.name}`" for field in fields],
    )


def _collect_partition_labels(partition: Column | str) -> Column:
    """Aggregate distinct partition labels into a space-separated string, since observed metrics must be scalars."""
    return array_join(collect_set(partition), " ")
