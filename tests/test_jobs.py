"""Tests for stage orchestration, full builds and incremental merges."""

import threading
import time
from unittest.mock import Mock

import pytest

from feederlake.jobs import drills
from feederlake.jobs.layers import LayerBuild
from feederlake.jobs.merges import LayerRefresh
from feederlake.jobs.stages import RunFailed, Stage, run_stages
from feederlake.plans.events import curate_events
from feederlake.plans.readings import curate_readings
from feederlake.plans.revisions import build_event_upserts, build_reading_upserts
from feederlake.schemas import EVENTS, OUTAGE_END, OUTAGE_START, READINGS
from feederlake.session import materialize
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    at,
    collect_by_key,
    make_event,
    raw_events,
    raw_readings,
    make_reading,
    table,
)
from tests.compare import assert_same_frames

LATER_INGEST_FIELDS = {"_ingest_timestamp": at(days=30), "_mes": 2}
DERIVED_LAYERS = ["silver", "gold"]


def test_failed_stage_is_retried(spark):
    flaky_task = Mock(side_effect=[OSError("first"), None])
    [result] = run_stages(spark, [[Stage("flaky", flaky_task, retries=2)]])
    assert (result.status, result.attempts, result.error) == (
        "succeeded",
        2,
        "OSError: first",
    )


def test_stage_failure_skips_downstream_steps(spark):
    failing_task = Mock(side_effect=OSError("gone"))
    sibling_task = Mock()
    downstream_task = Mock()
    steps = [
        [Stage("broken", failing_task, 1), Stage("beside", sibling_task, 1)],
        [Stage("later", downstream_task, 1)],
    ]
    with pytest.raises(RunFailed, match="broken: OSError: gone") as exc_info:
        run_stages(spark, steps)
    assert [stage.status for stage in exc_info.value.summary] == [
        "failed",
        "succeeded",
        "skipped",
    ]
    assert (
        failing_task.call_count,
        sibling_task.call_count,
        downstream_task.call_count,
    ) == (2, 1, 0)


def test_stages_in_same_step_run_concurrently(spark):
    barrier = threading.Barrier(2, timeout=30)
    summary = run_stages(spark, [[Stage(name, barrier.wait, 0) for name in "ab"]])
    assert [stage.status for stage in summary] == ["succeeded", "succeeded"]


def test_stage_is_cancelled_on_timeout(spark):
    def run_long_job():
        spark.range(10**15).selectExpr("max(hash(id))").collect()

    start_time = time.monotonic()
    with pytest.raises(RunFailed, match="took more than") as exc_info:
        run_stages(spark, [[Stage("endless", run_long_job, retries=1, time_limit=0.5)]])
    assert exc_info.value.summary[0].attempts == 2
    assert time.monotonic() - start_time < 60


@pytest.mark.parametrize("layers", [["copper"], ["bronze"], ["silver"]])
def test_run_rejects_unknown_layer_or_missing_inputs(lake, layers):
    with pytest.raises(ValueError):
        LayerBuild(lake).run(layers)


def test_curation_reports_deduplication_counts(spark, lake):
    raw_df = raw_readings(
        spark, [make_reading(reading_id) for reading_id in ("a", "a", "b", None, None)]
    )
    assert LayerBuild(lake, exports={READINGS: raw_df}).build_readings() == (5, 3, 2)


def test_reading_curation_is_skipped_when_event_curation_fails(spark, lake):
    with pytest.raises(RunFailed) as exc_info:
        LayerBuild(lake, substations=table(spark, "feeders")).run(["silver"])
    assert [stage.status for stage in exc_info.value.summary] == ["failed", "skipped"]
    assert not lake.readings.exists()


def test_empty_raw_layer_builds_empty_tables(spark, lake):
    summary = LayerBuild(lake, substations=table(spark, "substations")).run(
        DERIVED_LAYERS
    )
    assert summary[0].outcome == "Curation(read=0, kept=0, removed=0)"
    assert all(
        derived_table.read().isEmpty() for derived_table in lake.derived.values()
    )


def test_event_upserts_include_outage_starts_only_if_duration_changed(spark):
    existing_rows = [
        make_event("closed earlier", OUTAGE_START, at(hours=-2)),
        make_event("first end", OUTAGE_END, at(hours=-1)),
        make_event("loses its end", OUTAGE_START, at(minutes=-1)),
        make_event("moving end", OUTAGE_END, at(hours=1)),
        make_event("next end", OUTAGE_END, at(hours=2)),
        make_event(
            "gains an end", OUTAGE_START, at(hours=-5), alimentador_id="S1-AL02"
        ),
    ]
    batch_rows = [
        make_event(
            "moving end",
            OUTAGE_END,
            at(hours=1),
            alimentador_id="S1-AL02",
            **LATER_INGEST_FIELDS
        )
    ]
    substations_df = table(spark, "substations")
    curated_df = materialize(
        curate_events(raw_events(spark, existing_rows), substations_df)
    )
    upserts_df = build_event_upserts(
        curated_df, raw_events(spark, batch_rows), substations_df
    )
    durations = collect_by_key(upserts_df, "evento_id", "duracao_interrupcao_min")
    assert durations == {
        "loses its end": 121.0,
        "gains an end": 360.0,
        "moving end": 0.0,
    }


def test_reading_upserts_include_only_peer_groups_of_changed_meters(spark):
    existing_rows = [
        make_reading("next", 9.0, at(hours=1)),
        make_reading("peer", 5.0, medidor_id="M2"),
        make_reading("stranger", 5.0, medidor_id="M3", tipo_medidor="RURAL"),
    ]
    curated_df = materialize(curate_readings(raw_readings(spark, existing_rows)))
    batch_df = raw_readings(spark, [make_reading("late", 2.0, **LATER_INGEST_FIELDS)])
    peer_groups_df, upserts_df = build_reading_upserts(curated_df, batch_df)
    assert peer_groups_df.collect() == [("S1-AL01", "RESIDENCIAL")]
    assert collect_by_key(upserts_df, "leitura_id", "delta_kwh") == {
        "late": 2.0,
        "next": 7.0,
        "peer": 5.0,
    }


def append_raw_batch(lake, events, readings):
    lake.raw(EVENTS).append(raw_events(lake.spark, events), piece="_batch_id")
    lake.raw(READINGS).append(raw_readings(lake.spark, readings), piece="_batch_id")


def assert_matches_full_rebuild(build):
    lake = build.lake
    tables = (lake.events, lake.readings, lake.continuity, lake.health, lake.losses)
    merged_dfs = [derived_table.read() for derived_table in tables]
    build.run(DERIVED_LAYERS)
    for merged_df, rebuilt_table in zip(merged_dfs, tables):
        assert_same_frames(merged_df, rebuilt_table.read())


def test_refresh_with_edge_case_rows_matches_full_rebuild(spark, lake):
    tables = generate_edge_case_tables(seed=7, ids=300)
    feeds = (tables["grid_events"], tables["meter_readings"])
    build = LayerBuild(
        lake, substations=table(spark, "substations", tables["substations"])
    )
    append_raw_batch(lake, *(rows[30:] for rows in feeds))
    build.run(DERIVED_LAYERS)
    append_raw_batch(
        lake, *([row | LATER_INGEST_FIELDS for row in rows[:30]] for rows in feeds)
    )
    LayerRefresh.of(build).run(DERIVED_LAYERS)
    assert_matches_full_rebuild(build)


def test_refresh_after_failure_matches_full_rebuild(spark, lake):
    unaffected_fields = {
        "alimentador_id": "S2-AL06",
        "subestacao_id": "S2",
        "regional": "Sul",
    }
    earlier_ingest_fields = {"_ingest_timestamp": at(days=-1)}
    updated_fields = {"alimentador_id": "S1-AL04", **LATER_INGEST_FIELDS}
    append_raw_batch(
        lake,
        [
            make_event("moves", clientes_afetados=9, **earlier_ingest_fields),
            make_event("stays", **unaffected_fields),
        ],
        [
            make_reading("moves", 4.0, **earlier_ingest_fields),
            make_reading("follows", 6.0, at(hours=1), **earlier_ingest_fields),
            make_reading("stays", 1.0, medidor_id="M2", **unaffected_fields),
        ],
    )
    substations_df = table(spark, "substations")
    build = LayerBuild(lake, substations=substations_df)
    build.run(DERIVED_LAYERS)

    append_raw_batch(
        lake,
        [make_event("moves", **updated_fields)],
        [make_reading("moves", 5.0, medidor_id="M3", **updated_fields)],
    )
    drills.simulate_refresh_recovery(LayerRefresh.of(build))
    assert_matches_full_rebuild(build)


def test_refresh_processes_backdated_rows_and_batches_only_in_silver(spark, lake):
    def append_feeder_rows(feeder_id, **lineage):
        fields = {"alimentador_id": feeder_id, **lineage}
        append_raw_batch(
            lake,
            [make_event(feeder_id, **fields)],
            [make_reading(feeder_id, medidor_id=feeder_id, **fields)],
        )

    build = LayerBuild(lake, substations=table(spark, "substations"))
    append_feeder_rows("first")
    LayerRefresh.of(build).run(DERIVED_LAYERS)
    append_feeder_rows("in silver only", **LATER_INGEST_FIELDS)
    build.run(["silver"])
    append_feeder_rows("stamped long ago", _ingest_timestamp=at(days=-400))
    append_feeder_rows("rest of the first batch")
    LayerRefresh.of(build).run(DERIVED_LAYERS)
    assert [
        derived_table.read().count() for derived_table in lake.derived.values()
    ] == [4] * 5

    snapshot_paths = [
        derived_table.current().folder.path for derived_table in lake.derived.values()
    ]
    LayerRefresh.of(build).run(DERIVED_LAYERS)
    assert [
        derived_table.current().folder.path for derived_table in lake.derived.values()
    ] == snapshot_paths
