"""Tests that compare every query expressible in SQL with its DuckDB result on the same tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from feederlake.grid import Grid
from feederlake.jobs.layers import LayerBuild
from feederlake.queries import (
    continuity,
    continuity_sql,
    events,
    events_sql,
    health,
    health_sql,
    live,
    live_sql,
    losses,
    losses_sql,
    merges,
    merges_sql,
    messages,
    messages_sql,
    network,
    network_sql,
    quality,
    quality_sql,
    readings,
    readings_sql,
    runs,
    runs_sql,
)
from tests.awkward import write_edge_case_dataset
from tests.compare import assert_matches_sql

STATEMENTS = {
    messages.ingest_events: messages_sql.DECODED_EVENTS,
    messages.ingest_readings: messages_sql.DECODED_READINGS,
    messages.ingest_alarms: messages_sql.DECODED_ALARMS,
    messages.follow_live_broker: messages_sql.RAW_PARTITION_COUNTS,
    messages.topic_snapshot: messages_sql.TOPIC_BACKLOG,
    messages.validate_messages: messages_sql.REJECTED_MESSAGES,
    messages.derive_alarms: messages_sql.DERIVED_ALARMS,
    quality.event_null_profile: quality_sql.EVENT_NULL_PROFILE,
    quality.event_coverage: quality_sql.EVENT_COVERAGE,
    quality.reading_quality: quality_sql.READING_QUALITY,
    quality.duplicate_rates: quality_sql.DUPLICATE_RATES,
    quality.raw_value_counts: quality_sql.RAW_VALUE_COUNTS,
    quality.flagged_voltage_by_region: quality_sql.FLAGGED_VOLTAGE_BY_REGION,
    quality.latest_readings: quality_sql.LATEST_READINGS,
    quality.flagged_readings: quality_sql.FLAGGED_READINGS,
    events.curate_events: events_sql.CURATED_EVENTS,
    events.pair_outages: events_sql.OUTAGE_PAIRS,
    events.outage_incidents: events_sql.OUTAGE_INCIDENTS,
    events.criticality_by_region: events_sql.CRITICALITY_BY_REGION,
    events.event_matrix: events_sql.EVENT_MATRIX,
    events.top_outage_feeders: events_sql.TOP_OUTAGE_FEEDERS,
    readings.curate_readings: readings_sql.CURATED_READINGS,
    readings.consumption_deltas: readings_sql.CONSUMPTION_DELTAS,
    readings.peer_anomaly_scores: readings_sql.PEER_ANOMALY_SCORES,
    readings.clipped_peer_baselines: readings_sql.CLIPPED_PEER_BASELINES,
    readings.interval_aware_fraud_scores: readings_sql.INTERVAL_AWARE_FRAUD_SCORES,
    readings.suspect_meters: readings_sql.SUSPECT_METERS,
    readings.lasting_consumption_drops: readings_sql.LASTING_DROPS,
    readings.reading_signal_rates: readings_sql.READING_SIGNAL_RATES,
    readings.top_fraud_feeders: readings_sql.TOP_FRAUD_FEEDERS,
    readings.meter_class_counts: readings_sql.METER_CLASS_COUNTS,
    readings.load_profile: readings_sql.LOAD_PROFILE,
    readings.voltage_by_region: readings_sql.VOLTAGE_BY_REGION,
    readings.voltage_flag_audit: readings_sql.VOLTAGE_FLAG_AUDIT,
    readings.voltage_conformity: readings_sql.VOLTAGE_CONFORMITY,
    readings.feeder_peak_demand: readings_sql.FEEDER_PEAK_DEMAND,
    readings.meter_completeness: readings_sql.METER_COMPLETENESS,
    readings.meter_outage_confirmation: readings_sql.METER_OUTAGE_CONFIRMATION,
    continuity.monthly_continuity: continuity_sql.MONTHLY_CONTINUITY,
    continuity.continuity_on_served_customers: continuity_sql.CONTINUITY_ON_SERVED_CUSTOMERS,
    continuity.major_event_days: continuity_sql.MAJOR_EVENT_DAYS,
    continuity.trace_continuity_figures: continuity_sql.TRACED_OUTAGES,
    continuity.continuity_summary: continuity_sql.CONTINUITY_SUMMARY,
    continuity.violations_by_area: continuity_sql.VIOLATIONS_BY_AREA,
    continuity.continuity_by_region: continuity_sql.CONTINUITY_BY_REGION,
    continuity.compliance_matrix: continuity_sql.COMPLIANCE_MATRIX,
    continuity.dec_by_substation: continuity_sql.DEC_BY_SUBSTATION,
    continuity.worst_dec: continuity_sql.WORST_DEC,
    continuity.dec_violations: continuity_sql.DEC_VIOLATIONS,
    health.feeder_health: health_sql.FEEDER_HEALTH,
    health.feeder_reliability: health_sql.FEEDER_RELIABILITY,
    health.rolling_feeder_health: health_sql.ROLLING_FEEDER_HEALTH,
    health.equipment_failure_rates: health_sql.EQUIPMENT_FAILURE_RATES,
    health.health_by_region: health_sql.HEALTH_BY_REGION,
    health.health_by_age: health_sql.HEALTH_BY_AGE,
    health.health_matrix: health_sql.HEALTH_MATRIX,
    health.critical_feeders: health_sql.CRITICAL_FEEDERS,
    losses.feeder_losses: losses_sql.FEEDER_LOSSES,
    losses.feeder_energy_balance: losses_sql.ENERGY_BALANCE,
    losses.fraud_losses_at_dated_tariffs: losses_sql.FRAUD_LOSSES_AT_DATED_TARIFFS,
    losses.unsupplied_energy_from_demand: losses_sql.UNSUPPLIED_ENERGY_FROM_DEMAND,
    losses.losses_by_region: losses_sql.LOSSES_BY_REGION,
    losses.losses_summary: losses_sql.LOSSES_SUMMARY,
    losses.top_losses: losses_sql.TOP_LOSSES,
    losses.losses_vs_health: losses_sql.LOSSES_VS_HEALTH,
    network.topology_summary: network_sql.TOPOLOGY_SUMMARY,
    network.topology_mismatches: network_sql.TOPOLOGY_MISMATCHES,
    network.curated_value_counts: network_sql.CURATED_VALUE_COUNTS,
    network.region_status_counts: network_sql.REGION_STATUS_COUNTS,
    network.feeder_leaderboards: network_sql.FEEDER_LEADERBOARDS,
    runs.run_all_layers: runs_sql.ALL_TABLE_TOTALS,
    runs.run_bronze_layer: messages_sql.RAW_PARTITION_COUNTS,
    runs.run_silver_layer: runs_sql.CURATED_PARTITION_TOTALS,
    runs.run_gold_layer: runs_sql.INDICATOR_REGION_TOTALS,
    runs.publish_named_tables: runs_sql.SUBSTATION_OVERVIEW,
    runs.resume_ingest_after_stop: runs_sql.READINGS_STORED_ONCE,
    runs.replay_after_lost_checkpoint: runs_sql.EVENTS_AFTER_REPLAY,
    merges.upsert_curated_events: merges_sql.MERGED_EVENTS,
    merges.upsert_curated_readings: merges_sql.MERGED_READINGS,
    merges.upsert_monthly_continuity: merges_sql.RESTATED_CONTINUITY,
    merges.upsert_health_and_losses: merges_sql.RECLASSIFIED_FEEDERS,
    merges.refresh_all_layers: merges_sql.REFRESH_TOTALS,
    live.stream_event_totals: live_sql.EVENT_TOTALS,
    live.stream_reading_totals: live_sql.READING_TOTALS,
    live.stream_outage_tracker: live_sql.TRACKED_OUTAGES,
    live.stream_feeder_voltage: live_sql.FEEDER_VOLTAGE_SLOTS,
    live.stream_alarm_matching: live_sql.MATCHED_ALARMS,
}

# Queries that read curated tables and together cover the remaining business rules.
STUDIES = [
    continuity.continuity_on_served_customers,
    continuity.compliance_matrix,
    health.rolling_feeder_health,
    losses.fraud_losses_at_dated_tariffs,
    losses.losses_vs_health,
    network.topology_mismatches,
    readings.meter_completeness,
    readings.peer_anomaly_scores,
    merges.upsert_curated_events,
    merges.upsert_curated_readings,
    continuity.trace_continuity_figures,
    readings.clipped_peer_baselines,
    readings.interval_aware_fraud_scores,
    readings.suspect_meters,
    readings.meter_outage_confirmation,
]


@pytest.fixture(scope="module")
def awkward_lake(spark, tmp_path_factory):
    """Return a directory of edge-case input tables and the silver and gold tables built from them."""
    grid = Grid(spark, str(tmp_path_factory.mktemp("awkward")))
    write_edge_case_dataset(grid.folder, seed=2)
    build = LayerBuild(
        grid.lake, substations=grid.table("substations"), exports=grid.exports
    )
    build.run(["silver", "gold"])
    return grid.folder


@pytest.fixture(scope="module")
def comparisons(spark, folder, request):
    """Run the selected comparisons in a thread pool, since a small query leaves most cores idle."""
    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    queries = [item.callspec.params["query"] for item in selected_tests]
    pool = ThreadPoolExecutor(4)
    yield {query: pool.submit(compare, spark, query, folder) for query in queries}
    pool.shutdown(cancel_futures=True)


def compare(spark, query, folder):
    assert_matches_sql(query(spark, folder), STATEMENTS[query], folder)


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()


@pytest.mark.parametrize("query", STUDIES)
def test_query_matches_reference_sql_on_stored_edge_case_tables(
    spark, awkward_lake, query
):
    compare(spark, query, awkward_lake)
