"""Tests for event and reading curation against hand-computed expected values."""

from feederlake.plans import events as event_plans
from feederlake.plans import fraud
from feederlake.plans.readings import curate_readings, differenced_readings
from feederlake.policy import Policy
from feederlake.schemas import FAULT, OUTAGE_END, OUTAGE_START
from tests.builders import (
    at,
    collect_by_key,
    make_event,
    raw_events,
    raw_readings,
    make_reading,
    table,
)


def compute_outage_durations(spark, rows):
    durations_df = event_plans.timed_events(raw_events(spark, rows))
    non_end_events_df = durations_df.filter(durations_df.tipo_evento != OUTAGE_END)
    return collect_by_key(non_end_events_df, "evento_id", "duracao_interrupcao_min")


def test_outage_end_matches_all_preceding_open_starts(spark):
    starts = [
        make_event("a", OUTAGE_START),
        make_event("b", OUTAGE_START, at(minutes=30)),
    ]
    ends = [
        make_event(f"end{hours}", OUTAGE_END, at(hours=hours)) for hours in (-1, 1, 2)
    ]
    assert compute_outage_durations(spark, starts + ends) == {"a": 60.0, "b": 30.0}


def test_outage_end_matches_within_six_hours_at_second_precision(spark):
    rows = []
    for name, seconds in {
        "at once": 0,
        "just in time": 21_600.9,
        "late": 21_601,
    }.items():
        rows.append(
            make_event(name, OUTAGE_START, alimentador_id=name, duracao_estimada_min=45)
        )
        rows.append(
            make_event(
                f"{name} end", OUTAGE_END, at(seconds=seconds), alimentador_id=name
            )
        )
    assert compute_outage_durations(spark, rows) == {
        "at once": 0.0,
        "just in time": 360.0,
        "late": 45.0,
    }


def test_duration_uses_estimate_for_faults_and_starts_missing_id_feeder_or_time(spark):
    rows = [
        make_event("fault", FAULT, duracao_estimada_min=1),
        make_event(None, OUTAGE_START, duracao_estimada_min=2),
        make_event(
            "no feeder", OUTAGE_START, alimentador_id=None, duracao_estimada_min=3
        ),
        make_event("no time", OUTAGE_START, None, duracao_estimada_min=None),
        make_event("end", OUTAGE_END, at(hours=1)),
        make_event("end without feeder", OUTAGE_END, at(hours=1), alimentador_id=None),
    ]
    assert compute_outage_durations(spark, rows) == {
        "fault": 1.0,
        None: 2.0,
        "no feeder": 3.0,
        "no time": None,
    }


def test_superseded_outage_end_is_not_matched(spark):
    rows = [
        make_event("start", OUTAGE_START, duracao_estimada_min=45),
        make_event("mistake", FAULT, at(hours=1), _ingest_timestamp=at(days=1)),
        make_event("mistake", OUTAGE_END, at(hours=1)),
    ]
    assert compute_outage_durations(spark, rows) == {"start": 45.0, "mistake": 0.0}


def test_retains_events_with_unmatched_substation(spark):
    raw_df = raw_events(
        spark, [make_event("known"), make_event("unknown", subestacao_id="S9")]
    )
    substations_df = table(
        spark, "substations", [{"se_id": "S1", "se_ano_instalacao": 2010}]
    )
    curated_df = event_plans.curate_events(
        raw_df, substations_df, Policy(as_of_year=2030)
    )
    actual = collect_by_key(
        curated_df, "evento_id", "se_idade_anos", "score_criticidade"
    )
    assert actual == {"known": (20, 10.0), "unknown": (None, 15.0)}


def test_each_severe_event_produces_alarm_with_unique_id(spark):
    severe_events = [
        make_event(event_id, severidade="ALTO") for event_id in (None, "", "null")
    ]
    rows = [
        *severe_events,
        make_event("worst", severidade="CRITICO"),
        make_event("misspelled", severidade="alto"),
    ]
    alarms_df = event_plans.derive_alarms(raw_events(spark, rows))
    shutdown_flags = collect_by_key(
        alarms_df, "evento_id_origem", "requer_desligamento"
    )
    assert shutdown_flags == {None: False, "": False, "null": False, "worst": True}
    assert alarms_df.select("alarme_id").distinct().count() == 4


def test_deltas_are_ordered_by_reading_time_and_reset_after_null(spark):
    cumulative_kwh = [10.0, 12.0, 11.0, None, 20.0]
    rows = [
        make_reading(f"r{i}", kwh, at(minutes=15 * i))
        for i, kwh in enumerate(cumulative_kwh)
    ]
    deltas_df = differenced_readings(raw_readings(spark, rows[::-1]))
    columns = (
        "intervalo_real_min",
        "delta_kwh",
        "is_delta_negativo",
        "delta_kwh_ajustado",
    )
    assert collect_by_key(deltas_df, "leitura_id", *columns) == {
        "r0": (None, 10.0, False, 10.0),
        "r1": (15.0, 2.0, False, 2.0),
        "r2": (15.0, -1.0, True, 0.0),
        "r3": (15.0, None, None, None),
        "r4": (15.0, 20.0, False, 20.0),
    }


def test_negative_delta_is_suspect_only_for_cumulative_readings(spark):
    rows = [
        make_reading(
            f"r{i}", kwh, at(minutes=15 * i), fonte_sistema="MEDICAO-INTERVALO"
        )
        for i, kwh in enumerate([10.0, 12.0, 11.0])
    ]
    raw_df = raw_readings(spark, rows)
    standard_scores = collect_by_key(
        curate_readings(raw_df), "leitura_id", "score_fraude", "nivel_suspeita"
    )
    assert standard_scores == {
        "r0": (0, "NORMAL"),
        "r1": (0, "NORMAL"),
        "r2": (70, "ALTO"),
    }
    interval_aware_df = fraud.compute_interval_aware_scores(
        differenced_readings(raw_df)
    )
    assert collect_by_key(
        interval_aware_df, "leitura_id", "is_suspeita_fraude", "was_suspect"
    )["r2"] == (False, True)


def test_longest_run_of_suspect_readings(spark):
    cumulative_kwh = [50.0, 49.0, 90.0, 89.0, 88.0, 87.0, 130.0]
    rows = [
        make_reading(f"r{i}", kwh, at(hours=i)) for i, kwh in enumerate(cumulative_kwh)
    ]
    rows[-1]["cliente_id"] = None
    normal_reading = make_reading("honest", 40.0, medidor_id="M2")
    suspect_meters_df = fraud.find_suspect_meters(
        curate_readings(raw_readings(spark, [*rows, normal_reading]))
    )
    columns = ("cliente_id", "readings", "suspect_readings", "longest_run")
    assert collect_by_key(suspect_meters_df, "medidor_id", *columns) == {
        "M1": (None, 7, 4, 3)
    }
