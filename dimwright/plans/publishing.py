"""Jobs that build derived tables from dimensions, change logs and facts. A rerun overwrites the previous output."""

from datetime import date, datetime

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, isnull

from dimwright.analytics.orders import (
    join_orders_to_dimensions,
    build_inferred_accounts,
)
from dimwright.audits.loads import summarize_staged_partitions
from dimwright.functions.times import timestamp_literal, utc_now
from dimwright.operators.current import (
    derive_changes_from_snapshot,
    get_current_versions,
    upsert_current,
)
from dimwright.operators.maintenance import with_version_keys
from dimwright.operators.slices import partition_slice
from dimwright.sources.dimension import DimensionTable
from dimwright.sources.scratch import scratch_scope
from dimwright.sources.stored import month_section
from dimwright.sources.tables import (
    open_table,
    overwrite_partitions,
    read_table,
    replace_table,
)
from dimwright.specs import ACCOUNTS, EXPIRATION, PARTITION, dimension_spec


def publish_current(
    spark: SparkSession, dimension: str, *, dim_table: str, dst_table: str
) -> None:
    """Publish one current row per key, even if duplicate inserts have created several.

    Args:
        dim_table: The dimension table.
        dst_table: The output table for the current rows.
    """
    replace_table(
        get_current_versions(read_table(spark, dim_table), dimension_spec(dimension)),
        dst_table,
    )


@scratch_scope()
def publish_version_keys(
    spark: SparkSession, dimension: str, *, dim_table: str, dst_table: str
) -> None:
    """Publish a dimension with a deterministic surrogate key and a version number on every row.

    Args:
        dim_table: The dimension table.
        dst_table: The copy of the dimension with surrogate keys.
    """
    replace_table(
        with_version_keys(read_table(spark, dim_table), dimension_spec(dimension)),
        dst_table,
    )


def merge_log(
    spark: SparkSession,
    dimension: str,
    *,
    log_table: str,
    src_table: str,
    dst_table: str,
) -> None:
    """Merge a change log into a table with one row per key, applying upserts and deletes and ignoring stale changes.

    Args:
        log_table: The change log.
        src_table: The table of existing rows.
        dst_table: The output table for the merged rows; may be the same as the source table.
    """
    merged_df = upsert_current(
        read_table(spark, src_table),
        read_table(spark, log_table),
        dimension_spec(dimension),
    )
    replace_table(merged_df, dst_table)


def derive_changes(
    spark: SparkSession,
    dimension: str,
    *,
    snapshot_table: str,
    dim_table: str,
    dst_table: str,
) -> None:
    """Diff a full snapshot against a dimension and write the changes needed to synchronize the dimension.

    Args:
        snapshot_table: The full snapshot, with one row per key.
        dim_table: The dimension table.
        dst_table: The output change table.
    """
    snapshot_df = read_table(spark, snapshot_table)
    dim_df = read_table(spark, dim_table)
    replace_table(
        derive_changes_from_snapshot(snapshot_df, dim_df, dimension_spec(dimension)),
        dst_table,
    )


def audit_loads(
    spark: SparkSession, *, src_table: str, dst_table: str, partition: str | None = None
) -> None:
    """Maintain an audit dimension with one record per staged load. Re-auditing a partition overwrites its record.

    Args:
        src_table: The staging table of account changes.
        dst_table: The audit table.
        partition: Audit only this partition.
    """
    staged_df = partition_slice(
        read_table(spark, src_table), PARTITION if partition else None, partition
    )
    overwrite_partitions(summarize_staged_partitions(staged_df), dst_table, PARTITION)


@scratch_scope()
def infer_accounts(
    spark: SparkSession,
    *,
    orders_table: str,
    dim_table: str,
    report_table: str,
    load_time: datetime | None = None,
) -> None:
    """Append placeholder versions (inferred members) for accounts that have orders but are not yet in the dimension.

    Args:
        orders_table: The orders table.
        dim_table: The account dimension.
        report_table: The output table for this run's placeholders, with the number of unmatched orders for each.
        load_time: A placeholder's effective time if none of its orders has a timestamp, in UTC; defaults to now.
    """
    target = DimensionTable(spark, dim_table, ACCOUNTS)
    placeholders_df = build_inferred_accounts(
        read_table(spark, orders_table), target.read_existing(), load_time or utc_now()
    )
    replace_table(placeholders_df, report_table)
    target.write(
        target.widened(read_table(spark, report_table).drop("waiting_orders")),
        replace=(),
    )


@scratch_scope()
def load_order_facts(
    spark: SparkSession,
    *,
    orders_table: str,
    accounts_table: str,
    stores_table: str,
    dst_table: str,
    since: date | None = None,
) -> None:
    """Load the order fact table, joining each order to the account and store versions valid at order time.

    Args:
        orders_table: The orders table.
        accounts_table: The account dimension.
        stores_table: The store dimension.
        dst_table: The fact table.
        since: Load only from this date's month onward, plus orders with no timestamp; earlier months are unchanged.
    """
    orders_df, accounts_df, stores_df = (
        read_table(spark, table)
        for table in (orders_table, accounts_table, stores_table)
    )
    target = open_table(spark, dst_table, month_section("ordered_at"))
    partitions_to_replace = None
    if since:
        month_start = timestamp_literal(datetime(since.year, since.month, 1))
        orders_df = orders_df.where(
            isnull("ordered_at") | (col("ordered_at") >= month_start)
        )
        accounts_df, stores_df = (
            dim_df.where(col(EXPIRATION) > month_start)
            for dim_df in (accounts_df, stores_df)
        )
        partitions_to_replace = target.sections_from(f"{since:%Y%m}")
    target.write(
        join_orders_to_dimensions(orders_df, accounts_df, stores_df),
        replace=partitions_to_replace,
    )
