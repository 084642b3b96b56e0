"""Every deterministic job matches its reference SQL on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from annals.operators.quality import QualityError
from annals.plans import (
    audits,
    audits_sql,
    bronze,
    bronze_sql,
    capture,
    capture_sql,
    corrections,
    corrections_sql,
    erasure,
    erasure_sql,
    fact,
    fact_sql,
    fare_models,
    fare_models_sql,
    feed,
    feed_sql,
    gold,
    gold_sql,
    histories,
    histories_sql,
    identity,
    identity_sql,
    intake,
    intake_sql,
    reports,
    reports_sql,
    revenue,
    revenue_sql,
    runs,
    runs_sql,
    serving,
    serving_sql,
    silver,
    silver_sql,
    upkeep,
    upkeep_sql,
)
from annals.streaming import (
    gate,
    gate_sql,
    history,
    history_sql,
    ingest,
    ingest_sql,
    monitoring,
    monitoring_sql,
)
from tests.support import LARGE_SCALE_CONF, NON_UTC_CONF, assert_matches_sql, configured

REFERENCE_SQL_BY_JOB = {
    fact.fact_trips_load: fact_sql.FACT_TRIPS,
    bronze.bronze_batch_load: bronze_sql.INGESTED_EVENTS,
    bronze.bronze_json_ingest: bronze_sql.PARSED_MESSAGES,
    silver.silver_flatten: silver_sql.FLAT_AFTER_IMAGES,
    gold.gold_first_load: gold_sql.FIRST_VERSIONS,
    gold.gold_history_merge: gold_sql.MERGED_HISTORY,
    audits.quality_gate: audits_sql.CHECK_RESULTS,
    runs.full_run_all_batches: runs_sql.BATCHWISE_HISTORY,
    runs.batch_entry_ledger: runs_sql.BATCH_LEDGER,
    runs.restart_after_stop: runs_sql.HISTORY_BY_BATCH,
    runs.gate_stops_run: runs_sql.GATE_RESULTS,
    runs.history_rollback: runs_sql.HISTORY_BEFORE_LAST_BATCH,
    histories.history_change_feed: histories_sql.VERSION_FEED,
    gold.merge_action_preview: gold_sql.MERGE_ACTIONS,
    capture.fact_create_events: capture_sql.CREATE_EVENTS,
    capture.adjustment_change_events: capture_sql.ADJUSTMENT_EVENTS,
    capture.snapshot_diff_events: capture_sql.EXTRACT_DIFFERENCES,
    audits.lowest_key_trips: audits_sql.LOWEST_KEYS,
    audits.current_version_violations: audits_sql.CURRENT_VIOLATIONS,
    audits.offending_rows_trace: audits_sql.OFFENDING_ROWS,
    feed.no_change_events: feed_sql.NOOP_EVENTS,
    audits.history_row_defects: audits_sql.ROW_DEFECTS,
    audits.history_gaps_overlaps: audits_sql.GAPS_AND_OVERLAPS,
    fact.duplicate_trip_keys: fact_sql.DUPLICATE_KEYS,
    bronze.message_schema_drift: bronze_sql.SCHEMA_DRIFT,
    bronze.change_event_quarantine: bronze_sql.REJECTED_EVENTS,
    feed.before_image_breaks: feed_sql.IMAGE_BREAKS,
    feed.event_fate_trace: feed_sql.EVENT_FATES,
    fact.fact_history_reconcile: fact_sql.RECONCILIATION,
    histories.history_every_change: histories_sql.FULL_CHANGE_HISTORY,
    histories.history_with_deletes: histories_sql.HISTORY_WITH_DELETES,
    histories.history_seeded_from_fact: histories_sql.SEEDED_HISTORY,
    histories.history_from_snapshots: histories_sql.HISTORY_FROM_EXTRACTS,
    histories.history_overwrite_times: histories_sql.HISTORY_WITH_LATEST_TIMES,
    gold.history_late_backfill: gold_sql.BACKFILLED_HISTORY,
    histories.history_bitemporal: histories_sql.BITEMPORAL_HISTORY,
    gold.history_repair: gold_sql.REPAIRED_HISTORY,
    fact.fact_trips_upsert: fact_sql.UPSERTED_FACT,
    gold.history_add_column: gold_sql.HISTORY_WITH_TIPS,
    serving.current_trips: serving_sql.CURRENT_VERSIONS,
    serving.history_as_of: serving_sql.PAST_VERSIONS,
    serving.point_in_time_lookup: serving_sql.LOOKUP_RESULTS,
    serving.history_diff_between: serving_sql.NET_DIFFERENCES,
    reports.fare_periods: reports_sql.FARE_PERIODS,
    reports.daily_fares_as_known: reports_sql.DAILY_FARES,
    reports.fare_restatement: reports_sql.RESTATED_FARES,
    reports.trip_revision_summary: reports_sql.REVISIONS,
    audits.history_audit_sample: audits_sql.AUDIT_SAMPLE,
    feed.column_change_log: feed_sql.COLUMN_CHANGES,
    feed.net_change_per_batch: feed_sql.NET_CHANGES,
    feed.zip_correction_flows: feed_sql.ZIP_FLOWS,
    fact.null_safe_trip_keys: fact_sql.NULL_SAFE_KEYS,
    identity.trip_identity_groups: identity_sql.IDENTITY_GROUPS,
    identity.history_across_rekeys: identity_sql.HISTORY_ACROSS_KEYS,
    histories.user_state_history: histories_sql.USER_STATES,
    histories.supply_terms_history: histories_sql.SUPPLY_TERMS,
    ingest.stream_messages_to_silver: ingest_sql.SILVER_MESSAGES,
    history.stream_batch_merge: history_sql.HISTORY_BY_BATCH,
    history.stream_event_time_history: history_sql.EVERY_CHANGE,
    history.stream_current_state: history_sql.LATEST_VALUES,
    ingest.stream_event_dedup: ingest_sql.DISTINCT_EVENTS,
    monitoring.stream_quality_windows: monitoring_sql.HOURLY_QUALITY,
    monitoring.stream_edit_sessions: monitoring_sql.EDIT_SESSIONS,
    fare_models.fare_model_fit: fare_models_sql.TARIFF,
    capture.history_to_events: capture_sql.EVENTS_FROM_HISTORY,
    gold.history_retention: gold_sql.RETAINED_HISTORY,
    feed.feed_lateness: feed_sql.LATENESS,
    serving.history_version_keys: serving_sql.KEYED_VERSIONS,
    corrections.bulk_corrections_run: corrections_sql.CORRECTED_HISTORY,
    intake.all_sources_run: intake_sql.MULTI_SOURCE_HISTORY,
    upkeep.history_upkeep_run: upkeep_sql.MAINTAINED_HISTORY,
    gate.stream_gated_run: gate_sql.SCREENING_LEDGER,
    erasure.history_erase_trips: erasure_sql.REMAINING_ROWS,
    revenue.revenue_table_refresh: revenue_sql.REVENUE_BY_BATCH,
}

JOBS_REQUIRING_ROWS = (
    runs.full_run_all_batches,
    audits.lowest_key_trips,
    corrections.bulk_corrections_run,
)

# Spark config overrides for each dataset, keyed by the fixture that provides its directory.
CONF_BY_DATASET = {
    "sample_dir": {},
    "odd_dir": LARGE_SCALE_CONF | NON_UTC_CONF,
    "empty_dir": {},
}


@pytest.fixture(scope="module", params=CONF_BY_DATASET)
def outcomes(request, spark):
    """Run the selected jobs concurrently, since each one mostly waits when the tables are small."""
    data_dir = request.getfixturevalue(request.param)
    tests = [item for item in request.session.items if item.module is request.module]
    jobs = dict.fromkeys(test.callspec.params["job"] for test in tests)

    def run_job(job):
        return job(spark, data_dir).toArrow()

    with configured(spark, CONF_BY_DATASET[request.param]), ThreadPoolExecutor(
        4
    ) as pool:
        return data_dir, {job: pool.submit(run_job, job) for job in jobs}


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(outcomes, empty_dir, job):
    data_dir, futures = outcomes
    if data_dir == empty_dir and job in JOBS_REQUIRING_ROWS:
        with pytest.raises(QualityError, match="minimum_rows"):
            futures[job].result()
    else:
        assert_matches_sql(futures[job].result(), REFERENCE_SQL_BY_JOB[job], data_dir)
