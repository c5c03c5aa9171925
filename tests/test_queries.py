"""Compare each example query with its reference SQL on sample, synthetic and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from dimwright.queries import (
    analytics,
    audits,
    history,
    loading,
    maintenance,
    staging,
    streams,
)
from tests.helpers import (
    FORCE_SKEW_HANDLING_CONF,
    assert_ids_follow_arrival,
    assert_matches_sql,
    to_multiset,
)
from tests.made_up import write_tables

EXPECTED_SQL = {
    staging.historic_load: staging.HISTORIC_LOAD_WITHOUT_IDS_SQL,
    staging.historic_load_gapless: staging.HISTORIC_LOAD_GAPLESS_SQL,
    staging.historic_load_rerun: staging.HISTORIC_LOAD_RERUN_WITHOUT_IDS_SQL,
    staging.historic_load_epoch_seconds: staging.HISTORIC_LOAD_EPOCH_SECONDS_SQL,
    staging.staging_backfill: staging.STAGING_BACKFILL_WITHOUT_IDS_SQL,
    staging.staging_repeatable_ids: staging.STAGING_REPEATABLE_IDS_SQL,
    staging.staging_consolidate: staging.STAGING_CONSOLIDATE_WITHOUT_IDS_SQL,
    staging.log_daily_compaction: staging.LOG_DAILY_COMPACTION_SQL,
    staging.log_purge_staged: staging.LOG_PURGE_STAGED_SQL,
    staging.change_slice_view: staging.CHANGE_SLICE_VIEW_SQL,
    staging.change_slice_preview: staging.CHANGE_SLICE_PREVIEW_SQL,
    staging.staging_quality_filter: staging.STAGING_QUALITY_FILTER_SQL,
    staging.import_typed_accounts: staging.IMPORT_TYPED_ACCOUNTS_SQL,
    loading.dimension_incremental: loading.DIMENSION_INCREMENTAL_SQL,
    loading.dimension_incremental_resume: loading.DIMENSION_INCREMENTAL_RESUME_SQL,
    loading.stores_dimension_incremental: loading.STORES_DIMENSION_INCREMENTAL_SQL,
    loading.daily_accounts_load: loading.DAILY_ACCOUNTS_LOAD_SQL,
    loading.daily_load_restart: loading.DAILY_LOAD_RESTART_SQL,
    loading.dimension_load_any_index: loading.DIMENSION_LOAD_ANY_INDEX_SQL,
    loading.dimension_catch_up: loading.DIMENSION_CATCH_UP_SQL,
    loading.dimension_initial_load: loading.DIMENSION_INITIAL_LOAD_SQL,
    loading.dimension_export_sync: loading.DIMENSION_EXPORT_SYNC_SQL,
    loading.dimension_append_inserts: loading.DIMENSION_APPEND_INSERTS_SQL,
    loading.dimension_apply_deletes: loading.DIMENSION_APPLY_DELETES_SQL,
    loading.dimension_skip_unchanged: loading.DIMENSION_SKIP_UNCHANGED_SQL,
    loading.dimension_overwrite_points: loading.DIMENSION_OVERWRITE_POINTS_SQL,
    loading.dimension_change_time_load: loading.DIMENSION_CHANGE_TIME_LOAD_SQL,
    history.history_rebuild: history.HISTORY_REBUILD_SQL,
    history.history_late_corrections: history.HISTORY_LATE_CORRECTIONS_SQL,
    history.accounts_current_upsert: history.ACCOUNTS_CURRENT_UPSERT_SQL,
    history.snapshot_to_changes: history.SNAPSHOT_TO_CHANGES_SQL,
    history.dimension_current: history.DIMENSION_CURRENT_SQL,
    history.dimension_change_feed: history.DIMENSION_CHANGE_FEED_SQL,
    maintenance.dimension_rollback: maintenance.DIMENSION_ROLLBACK_SQL,
    maintenance.dimension_repair_intervals: maintenance.DIMENSION_REPAIR_INTERVALS_SQL,
    maintenance.dimension_remove_replays: maintenance.DIMENSION_REMOVE_REPLAYS_SQL,
    maintenance.dimension_archive: maintenance.DIMENSION_ARCHIVE_SQL,
    maintenance.account_erasure: maintenance.ACCOUNT_ERASURE_SQL,
    maintenance.dimension_version_keys: maintenance.DIMENSION_VERSION_KEYS_SQL,
    maintenance.dimension_inferred_accounts: maintenance.DIMENSION_INFERRED_ACCOUNTS_SQL,
    maintenance.dimension_fill_placeholders: maintenance.DIMENSION_FILL_PLACEHOLDERS_SQL,
    audits.load_audit_dimension: audits.LOAD_AUDIT_DIMENSION_SQL,
    audits.staging_index_ranges: audits.STAGING_INDEX_RANGES_SQL,
    audits.dimension_dry_run: audits.DIMENSION_DRY_RUN_SQL,
    audits.log_stage_reconcile: audits.LOG_STAGE_RECONCILE_SQL,
    audits.stage_dimension_reconcile: audits.STAGE_DIMENSION_RECONCILE_SQL,
    audits.staging_window_coverage: audits.STAGING_WINDOW_COVERAGE_SQL,
    audits.log_column_profile: audits.LOG_COLUMN_PROFILE_SQL,
    audits.change_sequence_faults: audits.CHANGE_SEQUENCE_FAULTS_SQL,
    audits.dimension_integrity_audit: audits.DIMENSION_INTEGRITY_AUDIT_SQL,
    analytics.dimension_as_of: analytics.DIMENSION_AS_OF_SQL,
    analytics.dimension_column_changes: analytics.DIMENSION_COLUMN_CHANGES_SQL,
    analytics.dimension_hybrid_rank: analytics.DIMENSION_HYBRID_RANK_SQL,
    analytics.rank_periods: analytics.RANK_PERIODS_SQL,
    analytics.rank_migration: analytics.RANK_MIGRATION_SQL,
    analytics.daily_rank_population: analytics.DAILY_RANK_POPULATION_SQL,
    analytics.daily_points_movement: analytics.DAILY_POINTS_MOVEMENT_SQL,
    analytics.virtual_number_conflicts: analytics.VIRTUAL_NUMBER_CONFLICTS_SQL,
    analytics.orders_fact_load: analytics.ORDERS_FACT_LOAD_SQL,
    analytics.orders_link_audit: analytics.ORDERS_LINK_AUDIT_SQL,
    analytics.revenue_as_was_as_is: analytics.REVENUE_AS_WAS_AS_IS_SQL,
    analytics.family_heads: analytics.FAMILY_HEADS_SQL,
    analytics.duplicate_account_groups: analytics.DUPLICATE_ACCOUNT_GROUPS_SQL,
    streams.stream_log_to_staging: streams.STREAM_LOG_TO_STAGING_WITHOUT_IDS_SQL,
    streams.stream_dimension_load: streams.STREAM_DIMENSION_LOAD_SQL,
    streams.stream_latest_accounts: streams.STREAM_LATEST_ACCOUNTS_SQL,
    streams.stream_deduplicate_changes: streams.STREAM_DEDUPLICATE_CHANGES_WITHOUT_ARRIVAL_SQL,
    streams.stream_hourly_changes: streams.STREAM_HOURLY_CHANGES_SQL,
    streams.stream_edit_sessions: streams.STREAM_EDIT_SESSIONS_SQL,
    streams.stream_orders_enrich: streams.STREAM_ORDERS_ENRICH_SQL,
}

# These examples generate IDs with gaps, which the reference SQL cannot reproduce.
EXAMPLES_WITH_ID_GAPS = {staging.historic_load, staging.staging_consolidate}

MAX_CONCURRENT_EXAMPLES = 6


def assert_example_matches_sql(spark, example, folder, settings):
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    result = example(session, folder)
    assert_matches_sql(result, folder, EXPECTED_SQL[example])
    if example in EXAMPLES_WITH_ID_GAPS:
        assert_ids_follow_arrival(result)


@pytest.fixture(
    scope="module", params=["sample", "made_up_with_hot_keys_split", "empty"]
)
def tables(request, data_dir, made_up_tables, tmp_path_factory):
    """Return the input table directory and the session settings to use with it."""
    if request.param == "sample":
        return f"{data_dir}/sf0.01", {}
    if request.param == "empty":
        return write_tables(tmp_path_factory.mktemp("empty"), seed=1, size=0), {}
    return made_up_tables, FORCE_SKEW_HANDLING_CONF


@pytest.fixture(scope="module")
def checks(request, spark, tables):
    """Yield a future for each selected example's check. Running them serially would leave most cores idle."""
    selected = {
        item.callspec.params["example"]
        for item in request.session.items
        if "checks" in item.fixturenames
    }
    pool = ThreadPoolExecutor(MAX_CONCURRENT_EXAMPLES)
    yield {
        example: pool.submit(assert_example_matches_sql, spark, example, *tables)
        for example in EXPECTED_SQL
        if example in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("example", EXPECTED_SQL)
def test_example_matches_reference_sql(checks, example):
    checks[example].result()


def test_dimension_preview_returns_twenty_stored_rows(spark, data_dir):
    preview_df = loading.dimension_preview(spark, f"{data_dir}/sf0.001")
    stored_df = spark.read.parquet(f"{data_dir}/sf0.001/accounts_dim.parquet")
    preview_rows = to_multiset(preview_df)
    assert preview_rows.total() == 20
    assert preview_rows <= to_multiset(stored_df, *preview_df.columns)
