"""Tests for streaming loaders and monitors across batches, restarts and out-of-order data."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from feederlake.grid import Grid
from feederlake.plans.events import derive_alarms
from feederlake.queries import live_sql
from feederlake.queries.messages import follow_live_broker
from feederlake.schemas import ALARMS, EVENTS, FAULT, OUTAGE_END, OUTAGE_START, READINGS
from feederlake.sources.codec import decode
from feederlake.sources.tables import FileTable
from feederlake.streaming.cells import CellMonitor
from feederlake.streaming.ingest import RawLoader, following
from feederlake.streaming.monitors import AlarmMatcher, OutageTracker, VoltageMonitor
from feederlake.streaming.running import run_until_drained, await_queries
from feederlake.streaming.totals import EventTotals, ReadingTotals
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    add_parquet_file,
    at,
    collect_by_key,
    to_collected_timestamp,
    make_event,
    message,
    make_reading,
)
from tests.compare import assert_matches_sql


@pytest.fixture(autouse=True)
def few_state_partitions(settings):
    settings({"spark.sql.shuffle.partitions": "2"})


@pytest.fixture
def grid(spark, tmp_path):
    return Grid(spark, str(tmp_path / "data"))


def send_messages(grid, feed, *messages):
    add_parquet_file(grid.folder, f"{feed.kind}_messages", messages)


def drain_and_read(monitor):
    run_until_drained(monitor.writer())
    return monitor.read()


class PartialWriteLoader(RawLoader):
    def store(self, batch_df, batch_id):
        super().store(batch_df.filter("evento_id = 'a'"), batch_id)
        raise OSError("storage went away")


def test_retry_completes_partial_batch_with_same_ingest_timestamp(grid, lake):
    send_messages(
        grid, EVENTS, message(make_event("a")), message(make_event("b"), at(days=1))
    )
    with pytest.raises(StreamingQueryException, match="storage went away"):
        PartialWriteLoader(lake, EVENTS, grid.topic(EVENTS)).drain()
    loader = RawLoader(lake, EVENTS, grid.topic(EVENTS))
    loader.drain()
    send_messages(grid, EVENTS, message(make_event("next")))
    loader.drain()
    metadata_by_id = collect_by_key(
        loader.table.read(), "evento_id", "_ingest_timestamp", "_batch_id"
    )
    assert metadata_by_id["a"] == metadata_by_id["b"]
    assert metadata_by_id["next"][0] > metadata_by_id["a"][0]
    assert metadata_by_id["next"][1] == 1


def test_interrupted_replay_is_not_deduplicated_against_previous_load(grid, lake):
    send_messages(grid, EVENTS, message(make_event("a")), message(make_event("b")))
    RawLoader(lake, EVENTS, grid.topic(EVENTS)).drain()
    with pytest.raises(StreamingQueryException):
        PartialWriteLoader(lake, EVENTS, grid.topic(EVENTS), "replay").drain()
    RawLoader(lake, EVENTS, grid.topic(EVENTS), "replay").drain()
    counts_df = lake.raw(EVENTS).read().groupBy("evento_id").count()
    assert collect_by_key(counts_df, "evento_id", "count") == {"a": 2, "b": 2}


def test_following_ingests_messages_as_they_arrive(grid, lake):
    send_messages(grid, EVENTS, message(make_event("a")))
    with following(lake, {EVENTS: grid.topic(EVENTS)}, every_seconds=1) as queries:
        await_queries(queries, seconds=0)
        send_messages(grid, EVENTS, message(make_event("b")))
        queries[0].processAllAvailable()
    assert not queries[0].isActive
    loaded_at = collect_by_key(
        lake.raw(EVENTS).read(), "evento_id", "_ingest_timestamp"
    )
    assert loaded_at["a"] < loaded_at["b"]


def test_live_ingestion_loads_multi_batch_backlog_and_resumes(grid, lake):
    def ingest_and_count():
        counts_df = follow_live_broker(
            grid.spark, grid.folder, lake.root.path, batch_size=1
        )
        return collect_by_key(counts_df, "table_name", "row_count")

    for batch in range(4):
        send_messages(
            grid,
            EVENTS,
            message(make_event(f"a{batch}")),
            message(make_event(f"b{batch}")),
        )
    send_messages(grid, READINGS, message(make_reading("r")))
    assert ingest_and_count() == {"eventos_rede_raw": 8, "leituras_medidor_raw": 1}
    send_messages(grid, READINGS, message(make_reading("next")))
    assert ingest_and_count() == {"eventos_rede_raw": 8, "leituras_medidor_raw": 2}


def test_await_queries_propagates_query_failure(grid, lake):
    send_messages(grid, EVENTS, message(make_event("a")))
    with PartialWriteLoader(lake, EVENTS, grid.topic(EVENTS)).following() as query:
        with pytest.raises(StreamingQueryException, match="storage went away"):
            await_queries([query])


def test_event_totals_resume_without_double_counting(grid, lake):
    def refresh_totals():
        return drain_and_read(EventTotals(lake, grid.topic(EVENTS))).first()

    latest_event = make_event(
        "latest", severidade="ALTO", clientes_afetados=5, municipio=None
    )
    send_messages(
        grid, EVENTS, message(latest_event, at(hours=1)), message(None, at(hours=2))
    )
    assert refresh_totals() == (2, 1, 1, 5, FAULT, "ALTO", None, "S1-AL01")
    send_messages(grid, EVENTS, message(make_event("straggler", clientes_afetados=2)))
    assert refresh_totals() == (3, 2, 1, 7, FAULT, "ALTO", None, "S1-AL01")


def test_reading_totals_resume_without_double_counting(grid, lake):
    def refresh_totals():
        return drain_and_read(ReadingTotals(lake, grid.topic(READINGS))).first()

    flags = {"is_anomalia_consumo": True, "is_tensao_critica": True}
    send_messages(
        grid,
        READINGS,
        message(make_reading("a", **flags)),
        message(make_reading(None, **flags)),
    )
    assert refresh_totals() == refresh_totals() == (2, 1, 1, 1, 0)
    send_messages(
        grid,
        READINGS,
        message(make_reading("a", is_possivel_fraude=True, is_tensao_critica=True)),
    )
    assert refresh_totals() == (3, 2, 1, 2, 1)


def test_outages_open_close_and_expire_across_restarts(grid, lake):
    def send_and_get_states(*events):
        messages = (
            message(
                make_event(event_id, event_type, ts, alimentador_id=event_id[0]), ts
            )
            for event_id, event_type, ts in events
        )
        send_messages(grid, EVENTS, *messages)
        outages_df = drain_and_read(OutageTracker(lake, grid.topic(EVENTS)))
        return collect_by_key(outages_df, "evento_id", "outage_state")

    before_midnight = at(hours=11)
    after_midnight = at(hours=13)
    assert send_and_get_states(
        ("a", OUTAGE_START, before_midnight),
        ("b", OUTAGE_START, before_midnight),
        ("c end", OUTAGE_END, after_midnight),
    ) == {"a": "open", "b": "open"}
    assert send_and_get_states(("c", OUTAGE_START, before_midnight)) == {
        "a": "open",
        "b": "open",
        "c": "closed",
    }
    assert send_and_get_states(
        ("a end", OUTAGE_END, after_midnight), ("x", FAULT, at(hours=17, seconds=1))
    ) == {"a": "closed", "b": "expired", "c": "closed"}


def test_late_duplicate_with_earlier_timestamp_retracts_counted_reading(
    grid, lake, monkeypatch
):
    def refresh_time_buckets():
        voltage_df = drain_and_read(VoltageMonitor(lake, grid.topic(READINGS)))
        return collect_by_key(voltage_df, "slot_start", "readings", "max_deviation_pct")

    newer_duplicate = message(
        make_reading("r", time=at(minutes=20), tensao_v=0.0), at(minutes=30)
    )
    stale_message = message(make_reading("stale"), at(hours=1, seconds=1))
    send_messages(grid, READINGS, newer_duplicate, stale_message)
    assert refresh_time_buckets() == {
        to_collected_timestamp(at(minutes=15)): (1, 100.0)
    }

    send_messages(
        grid, READINGS, message(make_reading("r", tensao_v=231.0), at(minutes=1))
    )
    with monkeypatch.context() as patch:
        patch.delattr(CellMonitor, "_revise")
        with pytest.raises(StreamingQueryException):
            refresh_time_buckets()
    assert refresh_time_buckets() == {to_collected_timestamp(at()): (1, 5.0)}


def test_batch_recomputes_only_affected_cells_regardless_of_history_size(
    grid, lake, monkeypatch
):
    def make_reading_message(feeder, bucket, suffix=""):
        timestamp = at(minutes=15 * bucket)
        return message(
            make_reading(
                f"{feeder}{bucket}{suffix}", time=timestamp, alimentador_id=feeder
            ),
            timestamp,
        )

    make_monitor = partial(VoltageMonitor, lake, grid.topic(READINGS))
    original_read = FileTable.read
    input_files = []

    def read_spy(table, partitions):
        df = original_read(table, partitions)
        input_files.extend(df.inputFiles())
        return df

    send_messages(
        grid,
        READINGS,
        *(
            make_reading_message(feeder, bucket)
            for feeder in "ab"
            for bucket in range(200)
        ),
    )
    run_until_drained(make_monitor().writer())
    send_messages(grid, READINGS, make_reading_message("a", 7, "late"))
    with monkeypatch.context() as patch:
        patch.setattr(FileTable, "read", read_spy)
        run_until_drained(make_monitor().writer())
    revisions_df = grid.spark.read.parquet(
        (lake.live(VoltageMonitor.name) / "slots").path
    )
    assert len(input_files) == 2
    assert collect_by_key(
        revisions_df.filter("revision[0] = 1 AND present"), "subject", "readings"
    ) == {"a": 2}
    assert make_monitor().read().count() == 400


def test_alarms_match_events_across_restarts_and_midnight(grid, lake):
    def make_alarm_message(alarm_id, source_event_id, timestamp):
        return message(
            {"alarme_id": alarm_id, "evento_id_origem": source_event_id}, timestamp
        )

    def refresh_matches():
        matches_df = drain_and_read(
            AlarmMatcher(lake, grid.topic(EVENTS), grid.topic(ALARMS))
        )
        return sorted(
            (row.outcome, row.evento_id, row.alarme_id) for row in matches_df.collect()
        )

    send_messages(
        grid,
        EVENTS,
        message(make_event("e1", severidade="ALTO"), at(hours=12, minutes=-5)),
    )
    send_messages(
        grid, ALARMS, make_alarm_message("early", "e2", at(hours=12, minutes=-1))
    )
    assert refresh_matches() == [("no_alarm", "e1", None), ("no_event", None, "early")]

    send_messages(
        grid,
        EVENTS,
        message(make_event("e2", severidade="CRITICO"), at(hours=12, minutes=1)),
    )
    on_time_ts = at(hours=12, minutes=5)
    late_ts = at(hours=12, minutes=5, seconds=1)
    send_messages(
        grid,
        ALARMS,
        make_alarm_message("timely", "e1", on_time_ts),
        make_alarm_message("tardy", "e1", late_ts),
    )
    assert refresh_matches() == [
        ("matched", "e1", "timely"),
        ("matched", "e2", "early"),
        ("no_event", None, "tardy"),
    ]


@pytest.mark.parametrize(
    ("monitor", "feeds", "statement"),
    [
        (EventTotals, [EVENTS], live_sql.EVENT_TOTALS),
        (OutageTracker, [EVENTS], live_sql.TRACKED_OUTAGES),
        (VoltageMonitor, [READINGS], live_sql.FEEDER_VOLTAGE_SLOTS),
        (AlarmMatcher, [EVENTS, ALARMS], live_sql.MATCHED_ALARMS),
    ],
    ids=["totals", "outages", "voltage", "alarms"],
)
def test_out_of_order_micro_batches_match_batch_sql(
    grid, lake, monitor, feeds, statement
):
    tables = generate_edge_case_tables(seed=5, ids=60)
    for feed in feeds:
        for batch in range(3):
            send_messages(grid, feed, *tables[f"{feed.kind}_messages"][batch::3])
    topics = [grid.topic(feed, files_per_batch=1) for feed in feeds]
    assert_matches_sql(drain_and_read(monitor(lake, *topics)), statement, grid.folder)


def test_alarms_can_be_derived_from_a_stream(spark, grid, tmp_path):
    send_messages(
        grid,
        EVENTS,
        message(make_event("grave", severidade="CRITICO")),
        message(make_event("mild")),
    )
    alarms_df = derive_alarms(decode(grid.topic(EVENTS).stream(), EVENTS))
    paths = {name: str(tmp_path / name) for name in ("path", "checkpointLocation")}
    run_until_drained(alarms_df.writeStream.format("parquet").options(**paths))
    alarm_type_by_event = collect_by_key(
        spark.read.parquet(paths["path"]), "evento_id_origem", "tipo_alarme"
    )
    assert alarm_type_by_event == {"grave": "ALARME_FALHA_EQUIPAMENTO"}
