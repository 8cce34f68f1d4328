"""Tests that builds and merges shuffle few full rows and that optimizations preserve results."""

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit

from feederlake.jobs.layers import LayerBuild
from feederlake.jobs.merges import LayerRefresh
from feederlake.jobs.publishing import publish_records
from feederlake.operators import lookups
from feederlake.operators.dedup import latest_per_key, latest_per_key_low_shuffle
from feederlake.operators.peers import with_peer_zscore
from feederlake.plans import readings as reading_plans
from feederlake.plans.events import curate_events
from feederlake.plans.revisions import find_affected_feeders
from feederlake.reports.controls import merge_outcomes
from feederlake.schemas import EVENTS, READINGS
from feederlake.session import materialize, concurrent_file_writers
from feederlake.sources import tables
from feederlake.sources.files import Location
from feederlake.sources.lake import Lake
from feederlake.sources.topics import FileTopic
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    at,
    collect_by_key,
    make_event,
    make_df,
    raw_events,
    raw_readings,
    make_reading,
    table,
)
from tests.compare import assert_same_frames

ROW_COUNT = 4000
LATER_INGEST_FIELDS = {"_ingest_timestamp": at(days=30)}


@pytest.fixture
def shuffled_rows(spark, settings):
    """Return a function that counts the rows an action shuffles, with auto-broadcast suppressed."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "1"})
    sc = spark.sparkContext

    def get_stage_ids():
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        jobs = map(
            tracker.getJobInfo, sc._jsc.sc().statusTracker().getJobIdsForTag("counted")
        )
        return {stage_id for job in jobs if job for stage_id in job.stageIds}

    def count_shuffled_rows(action):
        previous_stage_ids = get_stage_ids()
        sc.addJobTag("counted")
        try:
            action()
        finally:
            sc.removeJobTag("counted")
        status_store = sc._jsc.sc().statusStore()
        new_stage_ids = get_stage_ids() - previous_stage_ids
        tracked_stage_ids = filter(sc.statusTracker().getStageInfo, new_stage_ids)
        assert new_stage_ids
        return sum(
            status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
            for stage_id in tracked_stage_ids
        )

    return count_shuffled_rows


@pytest.fixture(scope="module")
def history(spark):
    rows = [
        make_reading(
            f"R{n}",
            float(n),
            at(minutes=n),
            medidor_id=f"M{n % 8}",
            subestacao_id=f"S{n % 4}",
        )
        for n in range(ROW_COUNT)
    ]
    return materialize(raw_readings(spark, rows + rows[:20]))


@pytest.fixture(scope="module")
def load(spark):
    reading_ids = [f"R{ROW_COUNT - 1}", *(f"new {n}" for n in range(7))]
    rows = [
        make_reading(
            reading_id,
            5000.0,
            at(minutes=ROW_COUNT),
            medidor_id=f"M{n}",
            **LATER_INGEST_FIELDS,
        )
        for n, reading_id in enumerate(reading_ids)
    ]
    return materialize(raw_readings(spark, rows))


def test_peer_zscore_does_not_shuffle_input_rows(history, shuffled_rows):
    def compute_scores():
        materialize(with_peer_zscore(history, "kwh_ativo", ["subestacao_id"]))

    assert shuffled_rows(compute_scores) < ROW_COUNT / 10


@pytest.mark.parametrize(("broadcast_bytes", "words"), [(10**6, 64), (0, 64), (0, 1)])
def test_key_set_is_exact_regardless_of_broadcast_limits(
    spark, monkeypatch, broadcast_bytes, words
):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(lookups, "FILTER_WORDS", words)
    names = [(None,), *((str(n),) for n in range(300))]
    df = make_df(spark, {"name": "string"}, names * 2)
    key_set = lookups.KeySet(
        make_df(spark, {"name": "string"}, names[:100] * 2), ["name"]
    )
    assert_same_frames(
        key_set.having(df), make_df(spark, {"name": "string"}, names[:100] * 2)
    )
    assert_same_frames(
        key_set.lacking(df), make_df(spark, {"name": "string"}, names[100:] * 2)
    )


def test_materialize_uses_zstd_unless_session_sets_codec(spark, settings):
    assert materialize(spark.range(1)).inputFiles()[0].endswith(".zstd.parquet")
    settings({"spark.sql.parquet.compression.codec": "snappy"})
    assert materialize(spark.range(1)).inputFiles()[0].endswith(".snappy.parquet")


def test_concurrent_file_writers_restores_session_config(spark, settings):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    with concurrent_file_writers(spark):
        with concurrent_file_writers(spark):
            assert int(spark.conf.get(config_key)) > 0
        assert int(spark.conf.get(config_key)) > 0
    assert spark.conf.get(config_key, None) is None
    settings({config_key: "3"})
    with concurrent_file_writers(spark):
        assert spark.conf.get(config_key) == "3"
    assert spark.conf.get(config_key) == "3"


@pytest.mark.parametrize("words", [1, 64])
def test_low_shuffle_dedup_matches_full_shuffle_dedup(spark, monkeypatch, words):
    monkeypatch.setattr(lookups, "FILTER_WORDS", words)
    versions = [(None if n % 50 == 0 else str(n % 200), n) for n in range(300)]
    df = make_df(spark, {"key": "string", "load": "int"}, versions + versions[-5:])
    args = df, ["key"], ["load"]
    assert_same_frames(latest_per_key_low_shuffle(*args), latest_per_key(*args))


def test_publishing_mostly_preserves_order_of_unique_records(spark, history, tmp_path):
    topic = FileTopic(spark, str(tmp_path / "topic"))
    publish_records(history, READINGS, topic)
    published = topic.snapshot().sort("msg_partition", "msg_offset").collect()
    kwh_values = [json.loads(message.msg_value)["kwh_ativo"] for message in published]
    assert sorted(kwh_values) == list(range(ROW_COUNT))
    assert (
        sum(curr == prev + 1 for prev, curr in zip(kwh_values, kwh_values[1:]))
        > ROW_COUNT * 0.9
    )


def test_curation_mostly_preserves_order_of_non_outage_events(spark):
    rows = [
        make_event(f"E{n}", "ALARME_SOBRECARGA", duracao_estimada_min=n)
        for n in range(ROW_COUNT)
    ]
    raw_df = materialize(raw_events(spark, rows))
    substations_df = table(spark, "substations")
    curated_df = curate_events(raw_df, broadcast(substations_df))
    durations = [
        row[0] for row in curated_df.select("duracao_interrupcao_min").collect()
    ]
    assert sorted(durations) == list(range(ROW_COUNT))
    assert (
        sum(curr == prev + 1 for prev, curr in zip(durations, durations[1:]))
        > ROW_COUNT * 0.9
    )


def test_build_shuffles_only_ids_of_non_outage_events(spark, lake, shuffled_rows):
    rows = [
        make_event(f"E{n}", "ALARME_SOBRECARGA", regional=f"R{n % 4}")
        for n in range(ROW_COUNT)
    ]
    raw_df = materialize(raw_events(spark, rows))
    substations_df = table(spark, "substations")
    build = LayerBuild(lake, None, broadcast(substations_df), {EVENTS: raw_df})
    assert shuffled_rows(build.build_events) < ROW_COUNT * 1.1
    assert lake.events.read().filter("regional = 'R1'").count() == ROW_COUNT / 4


def test_merge_does_not_shuffle_unchanged_rows(
    spark, history, load, tmp_path, shuffled_rows
):
    target_table = tables.DerivedTable(
        Location(spark, str(tmp_path)), ["subestacao_id"]
    )
    target_table.replace(history)
    assert (
        shuffled_rows(lambda: target_table.merge(load, ["leitura_id"])) < ROW_COUNT / 10
    )
    assert target_table.read().count() == history.count() + 7
    assert all(
        path.endswith(".zstd.parquet") for path in target_table.read().inputFiles()
    )


def test_merge_compacts_small_files(spark, tmp_path):
    target_table = tables.DerivedTable(
        Location(spark, str(tmp_path)), ["place"], gather=False
    )
    df = spark.range(0, 40, numPartitions=40).withColumn("place", lit("north"))
    target_table.replace(df)
    target_table.merge(df.filter("id = 0"), ["id"])
    assert (target_table.read().count(), len(target_table.read().inputFiles())) == (
        40,
        1,
    )


def test_build_shuffles_each_reading_and_its_id_once(lake, history, shuffled_rows):
    assert (
        shuffled_rows(LayerBuild(lake, exports={READINGS: history}).build_readings)
        < ROW_COUNT * 2.3
    )
    assert lake.readings.read().filter("delta_kwh = 8").count() == ROW_COUNT - 8


def test_meter_skew_handling_does_not_change_curated_readings(spark, monkeypatch):
    raw_df = materialize(
        raw_readings(
            spark, generate_edge_case_tables(seed=3, ids=200)["meter_readings"]
        )
    )
    row_counts = sorted(
        collect_by_key(
            raw_df.groupBy("medidor_id").count(), "medidor_id", "count"
        ).values()
    )
    monkeypatch.setattr(
        reading_plans, "TASK_ROWS", 10 * row_counts[len(row_counts) // 2]
    )
    deltas_df = reading_plans.with_deltas(reading_plans.kept_readings(raw_df))
    expected_df = reading_plans.finalize_curated_readings(
        reading_plans.with_scores(deltas_df)
    )
    assert_same_frames(reading_plans.curate_readings(raw_df), expected_df)


def test_incremental_load_for_all_meters_does_not_shuffle_history(
    lake, history, load, shuffled_rows
):
    LayerBuild(lake, exports={READINGS: history}).build_readings()
    refresh = LayerRefresh(lake, exports={READINGS: history.union(load)})
    assert shuffled_rows(refresh.build_readings) < ROW_COUNT / 2
    deltas = collect_by_key(lake.readings.read(), "leitura_id", "delta_kwh")
    assert (len(deltas), deltas[f"R{ROW_COUNT - 1}"], deltas["new 6"]) == (
        ROW_COUNT + 7,
        1008.0,
        1009.0,
    )


def test_find_affected_feeders_does_not_shuffle_history(
    spark, history, load, shuffled_rows
):
    events_df = raw_events(spark, [])
    affected_feeders = []

    def collect_affected_feeders():
        affected_feeders.extend(
            find_affected_feeders(
                events_df, events_df, history.union(load), load
            ).collect()
        )

    assert shuffled_rows(collect_affected_feeders) < ROW_COUNT / 10
    assert affected_feeders == [("S1-AL01",)]


def test_merge_outcomes_compares_only_incoming_ids(history, load, shuffled_rows):
    before_df = materialize(history.distinct())
    after_df = before_df.union(load.filter("leitura_id LIKE 'new%'"))
    outcome_counts = {}

    def count_outcomes():
        outcomes_df = merge_outcomes(before_df, after_df, load, READINGS)
        outcome_counts.update(
            collect_by_key(outcomes_df.groupBy("outcome").count(), "outcome", "count")
        )

    assert shuffled_rows(count_outcomes) < ROW_COUNT / 10
    assert outcome_counts == {"existing": ROW_COUNT - 1, "replaced": 1, "inserted": 7}


def test_indicator_refresh_does_not_shuffle_readings(
    lake, history, load, shuffled_rows
):
    def make_job(job_cls, readings_df):
        return job_cls(
            lake, None, table(lake.spark, "substations"), {READINGS: readings_df}
        )

    indicator_name = "perdas_comerciais_regional"
    make_job(LayerBuild, history).run(["silver"])
    make_job(LayerBuild, history).build_indicator(indicator_name)
    make_job(LayerBuild, history.union(load)).build_readings()
    refresh = make_job(LayerRefresh, history.union(load))
    assert (
        shuffled_rows(lambda: refresh.build_indicator(indicator_name)) < ROW_COUNT / 4
    )
    assert lake.losses.read().agg(F.sum("total_leituras")).first()[0] == ROW_COUNT + 7


def test_publishing_all_tables_shuffles_each_reading_and_its_id_once(
    spark, history, shuffled_rows
):
    lake = Lake(spark, schemas={"silver": "counted_silver", "gold": "counted_gold"})
    build = LayerBuild(lake, None, table(spark, "substations"), {READINGS: history})
    assert shuffled_rows(lambda: build.run(["silver", "gold"])) < ROW_COUNT * 2.4
    assert (
        spark.table(lake.readings.name).filter("subestacao_id = 'S1'").count()
        == ROW_COUNT / 4
    )
