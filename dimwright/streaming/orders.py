"""Enrich the order stream with the account change stream.

A change must be applied regardless of its age or how late it arrives, which rules out Spark's stream-stream outer
join. Instead, the two streams are unioned and account states are persisted in a table. An order's state can only be
replaced by one that sorts higher, so each micro-batch upserts its results and the maximum state per order is kept.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from dimwright.functions.rows import all_not_null, is_change_kind
from dimwright.functions.times import format_day_partition
from dimwright.operators.sequences import KeyedSequences, next_non_null
from dimwright.operators.skew import lookup_join, materialize_if_large
from dimwright.operators.temporal import join_latest_state
from dimwright.sources.cells import ShardLayout, period_of
from dimwright.sources.scratch import materialize
from dimwright.sources.stored import day_section
from dimwright.sources.upserts import upsert
from dimwright.sources.versioned import VersionedTable
from dimwright.specs import ACCOUNTS, ARRIVED_AT, CHANGED_AT, INSERT, UPDATE
from dimwright.streaming.runner import for_each_batch, build_progress_metadata

_ORDER_COLUMNS = ["order_id", "account_id", "ordered_at"]
_STATE_COLUMNS = ["state_time", ARRIVED_AT, "rank", "points"]

# Account states stay in the current partition until archived, then are partitioned by the day they were superseded.
_SUPERSEDED_AT = "superseded_at"
_CURRENT_SECTION = "standing"


def enriched_orders_writer(
    orders: DataFrame, change_log: DataFrame, output_path: str, states_path: str
) -> DataStreamWriter:
    """Return a writer that adds account rank and points as of order time, updating orders when changes arrive late."""
    spark = orders.sparkSession
    enriched_table = VersionedTable(spark, output_path, _order_partitioning().section)
    states_table = VersionedTable(spark, states_path, _state_partitioning().section)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_orders = batch_df.where(~all_not_null("state_time")).select(*_ORDER_COLUMNS)
        new_states = batch_df.where(all_not_null("state_time")).select(
            "account_id", *_STATE_COLUMNS
        )
        if progress := build_progress_metadata(batch_df, batch_id, states_table.notes):
            current_states = new_states.withColumn(
                _SUPERSEDED_AT, lit(None).cast("timestamp_ntz")
            )
            states_table.write(current_states, replace=(), notes=progress)
        if partitions_to_compact := [
            name
            for name in states_table.crowded_sections()
            if period_of(name) == _CURRENT_SECTION
        ]:
            _archive_superseded_states(states_table, partitions_to_compact)
        if enriched_table.exists:
            updates = _join_account_state(
                new_orders, _read_relevant_states(new_orders, states_table)
            )
            updates = updates.unionByName(
                _join_account_state(
                    _read_affected_orders(new_states, enriched_table), new_states
                )
            )
        else:
            updates = _join_account_state(new_orders, states_table.read())
        upsert(enriched_table, updates, ["order_id"], _STATE_COLUMNS)

    changes = change_log.where(
        is_change_kind(INSERT, UPDATE) & all_not_null(ACCOUNTS.key, CHANGED_AT)
    ).select(
        col(ACCOUNTS.key).alias("account_id"),
        col(CHANGED_AT).alias("state_time"),
        *_STATE_COLUMNS[1:],
    )
    return for_each_batch(
        orders.select(*_ORDER_COLUMNS).unionByName(changes, allowMissingColumns=True),
        process_batch,
    )


def _join_account_state(orders: DataFrame, states: DataFrame) -> DataFrame:
    state = struct(*_STATE_COLUMNS).alias("state")
    state_history = states.select(
        "account_id", col("state_time").alias("ordered_at"), state
    )
    joined = join_latest_state(
        orders, state_history, key="account_id", time="ordered_at", state="state"
    )
    return joined.select(*_ORDER_COLUMNS, "state.*")


def _order_partitioning() -> ShardLayout:
    return ShardLayout(day_section("ordered_at"), "account_id")


def _state_partitioning() -> ShardLayout:
    return ShardLayout(
        coalesce(format_day_partition(_SUPERSEDED_AT), lit(_CURRENT_SECTION)),
        "account_id",
    )


def _archive_superseded_states(
    states_table: VersionedTable, partitions: list[str]
) -> None:
    """Move superseded states to daily partitions so that lookups for later orders can skip them."""
    state_sequences = KeyedSequences.of(
        states_table.read(partitions).drop(_SUPERSEDED_AT),
        ["account_id"],
        _STATE_COLUMNS,
    )
    states_table.write(
        state_sequences.scan(**{_SUPERSEDED_AT: next_non_null("state_time")}).rows(),
        replace=partitions,
    )


def _read_relevant_states(orders: DataFrame, states_table: VersionedTable) -> DataFrame:
    """Read the stored states that may be in effect at or after each account's earliest order in ``orders``."""
    accounts = materialize(
        orders.groupBy("account_id").agg(F.min("ordered_at").alias("first_order"))
    )
    recent_states = states_table.read(
        _state_partitioning().since(
            states_table, accounts, format_day_partition("first_order")
        )
    )
    return materialize_if_large(
        lookup_join(recent_states, accounts, "account_id", "left_semi")
    )


def _read_affected_orders(states: DataFrame, orders_table: VersionedTable) -> DataFrame:
    """Read the stored orders placed at or after their account's earliest state in ``states``."""
    accounts = materialize(
        states.groupBy("account_id").agg(F.min("state_time").alias("oldest"))
    )
    recent_orders = orders_table.read(
        _order_partitioning().since(
            orders_table, accounts, format_day_partition("oldest")
        )
    )
    affected_orders = lookup_join(recent_orders, accounts, "account_id", "inner").where(
        col("ordered_at") >= col("oldest")
    )
    return materialize_if_large(affected_orders.select(*_ORDER_COLUMNS))
