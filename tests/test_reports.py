"""Tests for reports and analyses on small synthetic datasets with hand-computed results."""

import math
from datetime import date

import pytest

from feederlake.plans import balance, demand, metering
from feederlake.plans.continuity import flag_major_event_days, trace_continuity
from feederlake.plans.events import timed_events
from feederlake.plans.readings import (
    kept_readings,
    scored_readings,
    with_supply_quality,
)
from feederlake.plans.topology import summarize_topology
from feederlake.reports import continuity, curated, health, losses, raw
from feederlake.schemas import INTERVAL_SOURCE, OUTAGE_END, OUTAGE_START
from tests.builders import (
    at,
    collect_by_key,
    to_collected_timestamp,
    make_event,
    raw_events,
    raw_readings,
    make_reading,
    table,
)


def make_feeder_rows(spark, extra_schema, rows, *extra_exprs):
    """Build a DataFrame of feeders and their regions, with a fixed substation and municipality."""
    df = spark.createDataFrame(
        rows, f"alimentador_id string, regional string, {extra_schema}"
    )
    return df.coalesce(1).selectExpr(
        "*", "'S1' AS subestacao_id", "'Vila' AS municipio", *extra_exprs
    )


def test_continuity_reports(spark):
    monthly_df = make_feeder_rows(
        spark,
        "dec_horas double, fec_vezes double, pct_limite_dec double, violacao_dec boolean",
        [
            ("c", "N", 9.0, 1.0, 112.5, True),
            ("b", "N", 9.0001, 2.0, 112.5, True),
            ("a", None, 16.0, None, 200.0, True),
            ("d", None, None, None, None, None),
            (None, "S", 9.0, 6.0, 112.5, True),
            ("e", "S", 8.0, 3.0, 100.0, False),
        ],
        *(
            "2026 AS ano",
            "1 AS mes",
            "8D AS limite_dec_horas",
            "violacao_dec AS violacao_alguma",
        ),
    )
    assert [row[0] for row in continuity.dec_violations(monthly_df).collect()] == [
        "a",
        None,
        "b",
        "c",
    ]
    assert set(continuity.summarize_by_region(monthly_df).collect()) == {
        ("N", 9.0001, 1.5, 112.5, 2, 2),
        ("S", 8.5, 4.5, 106.3, 2, 1),
        (None, 16.0, None, 200.0, 2, 1),
    }
    totals = collect_by_key(
        continuity.dec_by_substation(monthly_df), "regional", "dec_acumulado"
    )
    assert totals == {"N": 18.0001, "S": 17.0, None: 16.0}


def test_health_reports(spark):
    health_df = make_feeder_rows(
        spark,
        "indice_saude double, classificacao_saude string, mttr_min double, se_idade_anos int",
        [
            ("a", "N", 20.0, "CRITICO", 100.0, 15),
            ("b", "N", 50.1, "ATENCAO", None, 16),
            ("c", None, 70.0, "NORMAL", None, 31),
            ("d", None, 90.0, "NORMAL", None, None),
        ],
        *("3 AS total_falhas", "2D AS mtbf_horas"),
    )
    assert set(health.by_region(health_df).collect()) == {
        ("N", 35.1, 2, 1, 1, 0, 100.0, 2.0),
        (None, 80.0, 2, 0, 0, 2, None, 2.0),
    }
    assert [
        row[1:] for row in sorted(health.summarize_by_age(health_df).collect())
    ] == [(20.0, 3.0, 1), (50.1, 3.0, 1), (80.0, 3.0, 2)]


def test_loss_reports(spark):
    losses_df = make_feeder_rows(
        spark,
        "total_perda_estimada_rs double, nivel_risco_perda string",
        [
            ("b", "N", 10000.5, "ALTO"),
            ("a", "N", 10000.5, "ALTO"),
            ("c", "N", 0.1, "BAIXO"),
            ("d", None, None, None),
        ],
        *(
            f"0.25D AS {col_name}"
            for col_name in (
                "receita_perdida_fraude_rs",
                "enf_receita_perdida_rs",
                "enf_kwh",
                "kwh_estimado_desviado",
                "pct_suspeitas",
            )
        ),
    )
    assert losses.summary(losses_df).first() == (20001.1, 1.0, 1.0, 1.0, 1.0, 4, 0, 2)
    health_df = make_feeder_rows(
        spark,
        "total_falhas int, indice_saude double, classificacao_saude string",
        [("b", "S", 1, 95.0, "NORMAL"), ("b", "N", 40, 25.0, "CRITICO")],
    )
    comparison_df = losses.compare_with_health(losses_df, health_df)
    result_df = comparison_df.select(
        "ranking", "alimentador_id", "perda_total_rs", "indice_saude"
    )
    assert result_df.collect() == [(1, "a", 10001.0, None), (2, "b", 10001.0, 25.0)]


def test_feeder_rankings_break_ties_by_id_and_sort_nulls_last(spark):
    events_df = make_feeder_rows(
        spark,
        "tipo_evento string, clientes_afetados int, score_criticidade double",
        [
            ("b", "N", OUTAGE_START, 5, 10.0),
            ("b", "N", "FALHA_EQUIPAMENTO", 5, 25.0),
            ("a", "N", OUTAGE_START, 10, None),
            ("c", "N", OUTAGE_START, None, 1.0),
            ("d", "N", OUTAGE_END, 99, 1.0),
        ],
    )
    assert curated.top_outage_feeders(events_df).drop(
        "regional", "municipio"
    ).collect() == [
        (1, "a", 1, 10, None),
        (2, "b", 2, 10, 17.5),
        (3, "c", 1, None, 1.0),
    ]
    assert curated.criticality_by_region(events_df).collect() == [("N", 9.25, 5, 119)]


def test_raw_reports_keep_duplicates_and_sort_latest_first(spark):
    ingested_rows = [("a", 1, True), ("b", 3, True), ("a", 2, True), ("c", 4, None)]
    readings_df = raw_readings(
        spark,
        [
            make_reading(
                reading_id,
                float(day),
                _ingest_timestamp=at(days=day),
                is_possivel_fraude=fraud_flag,
            )
            for reading_id, day, fraud_flag in ingested_rows
        ],
    )
    flagged = raw.flagged_readings(readings_df).collect()
    assert [(row.leitura_id, row.kwh_ativo) for row in flagged] == [
        ("b", 3),
        ("a", 2),
        ("a", 1),
    ]
    assert raw.reading_quality(readings_df).first() == (
        4,
        0,
        0,
        3,
        0,
        0.0,
        0.0,
        2.5,
        220.0,
    )


def test_topology_summary_rolls_up_orphans_only_into_network_total(spark):
    substations_df = table(
        spark,
        "substations",
        [{"se_id": "S1", "se_regional": "N"}, {"se_id": "S2", "se_regional": "N"}],
    )
    feeder_rows = [("f1", "S1", 10), ("f2", "S1", None), ("orphan", "S9", 5)]
    feeders_df = table(
        spark,
        "feeders",
        [
            dict(zip(("id", "subestacao_id", "num_clientes"), row))
            for row in feeder_rows
        ],
    )
    equipment_df = table(
        spark,
        "equipment",
        [{"alimentador_id": feeder_id} for feeder_id in ("f1", "f1", "gone")],
    )
    summary_df = summarize_topology(substations_df, feeders_df, equipment_df)
    count_columns = ("substation_count", "feeder_count", "device_count", "customers")
    assert collect_by_key(summary_df, "node", *count_columns) == {
        None: (2, 3, 3, 15),
        "N": (2, 2, 2, 10),
        "S1": (1, 2, 2, 10),
        "S2": (1, 0, 0, 0),
        "f1": (0, 1, 2, 10),
        "f2": (0, 1, 0, 0),
        "orphan": (0, 1, 0, 5),
    }


def test_voltage_conformity_excludes_interruptions_and_uses_inclusive_limit(spark):
    voltages_by_meter = {
        "on the limit": [220.0] * 97 + [200.0] * 3 + [None, 0.0],
        "poor": [220.0] * 3 + [150.0],
    }
    rows = [
        make_reading(f"{meter}{i}", medidor_id=meter, tensao_v=v)
        for meter in voltages_by_meter
        for i, v in enumerate(voltages_by_meter[meter])
    ]
    rows.append(
        make_reading(
            "interrupted", medidor_id="on the limit", tensao_v=90.0, num_interrupcoes=1
        )
    )
    conformity_df = metering.compute_voltage_conformity(
        with_supply_quality(raw_readings(spark, rows))
    )
    assert sorted(conformity_df.collect()) == [
        ("on the limit", 100, 3.0, 0.0, False),
        ("poor", 4, 0.0, 25.0, True),
    ]


def test_daily_peak_counts_each_meter_once_and_breaks_ties_by_earliest_slot(spark):
    demand_samples = [
        ("M1", 0, 1.0),
        ("M1", 5, 3.0),
        ("M2", 14, 1.0),
        ("M1", 15, 1.0),
        ("M2", 20, None),
        ("M2", 30, 4.0),
    ]
    rows = [
        make_reading(
            str(minute), time=at(minutes=minute), medidor_id=meter, kw_demanda=kw
        )
        for meter, minute, kw in demand_samples
    ]
    [peak] = demand.compute_daily_peaks(
        kept_readings(raw_readings(spark, rows))
    ).collect()
    assert peak == (
        "S1-AL01",
        date(2026, 1, 14),
        3,
        to_collected_timestamp(at()),
        4.0,
        3.0,
        0.75,
    )


def test_outlier_day_is_flagged_as_major_event(spark):
    affected_customers = [10] * 8 + [5120, 0]
    rows = [
        make_event(
            str(day), time=at(days=day), clientes_afetados=n, duracao_estimada_min=10
        )
        for day, n in enumerate(affected_customers)
    ]
    feeders_df = table(
        spark, "feeders", [{"num_clientes": 100}, {"num_clientes": None}]
    )
    daily_rows = (
        flag_major_event_days(timed_events(raw_events(spark, rows)), feeders_df)
        .sort("day")
        .collect()
    )
    # log2 of the daily DEC is 0 on eight days and 9 on one: mean 1, standard deviation 3.
    assert [(row.dec_minutos, row.is_major) for row in daily_rows] == [
        (1.0, False)
    ] * 8 + [(512.0, True)]
    assert math.log2(daily_rows[0].threshold_minutes) == pytest.approx(1 + 2.5 * 3)


def test_continuity_trace_links_contributions_to_source_messages(spark):
    rows = [
        make_event("closed", OUTAGE_START, clientes_afetados=1, _kafka_offset=1),
        make_event("closed", OUTAGE_START, clientes_afetados=6, _kafka_offset=2),
        make_event(None, OUTAGE_END, at(minutes=30), _kafka_offset=3),
        make_event(
            "unknown",
            duracao_estimada_min=None,
            clientes_afetados=5,
            alimentador_id="bare",
            _kafka_offset=4,
        ),
    ]
    readings_df = raw_readings(
        spark, [make_reading("a"), make_reading("b", cliente_id="C2")]
    )
    lineage_df = trace_continuity(raw_events(spark, rows), readings_df)
    columns = (
        "source_offset",
        "raw_rows",
        "duration_source",
        "end_offset",
        "dec_share",
        "fec_share",
    )
    assert collect_by_key(lineage_df, "evento_id", *columns) == {
        "closed": (2, 2, "measured", 3, 1.5, 3.0),
        "unknown": (4, 1, "none", None, None, 0.005),
    }


def test_energy_balance_compares_only_slots_with_valid_feeder_head_measurement(spark):
    head_rows = [
        (1, 1, 15, 9000.0),
        (2, 1, 15, 6.0),
        (3, 2, 16, 4.0),
        (4, 1, 30, 5.0),
        (5, 1, 30, -1.0),
    ]
    head_energy_df = table(
        spark,
        "feeder_head_energy",
        [(n, point, "S1-AL01", at(minutes=m), kwh) for n, point, m, kwh in head_rows],
    )
    rows = [
        make_reading(f"r{m}", kwh, at(minutes=m))
        for m, kwh in ((0, 100.0), (15, 105.0), (30, 200.0))
    ]
    rows += [
        make_reading(f"n{m}", kwh, at(minutes=m), medidor_id="M2")
        for m, kwh in ((0, -1.0), (15, 50.0))
    ]
    rows.append(
        make_reading(
            "i", 3.0, at(minutes=29), medidor_id="M3", fonte_sistema=INTERVAL_SOURCE
        )
    )
    balance_df = balance.feeder_energy_balance(
        head_energy_df, scored_readings(raw_readings(spark, rows))
    )
    assert balance_df.collect() == [("S1-AL01", 1, 3, 10.0, 8.0, 2.0, 20.0, 0.0)]


def test_sustained_drop_detection_flags_tampering_but_not_absence_or_seasonality(spark):
    usage_factors = {
        "tampered": [1, 1, 1, 0.25, 0.25, 0.25, 0.25],
        "away": [1, 1, 0, 0, 0, 1, 1],
    }
    usage_factors |= dict.fromkeys(("steady", "other", "third"), [1] * 7)
    rows = [
        {
            "registro_id": 1,
            "medidor_id": meter,
            "ts_leitura": at(days=day),
            "kwh_intervalo": factor * 2.0**-day,
        }
        for meter in usage_factors
        for day, factor in enumerate(usage_factors[meter])
    ]
    history_df = table(spark, "meter_history", rows)
    meters_df = table(spark, "meters")
    drops_df = balance.detect_sustained_consumption_drops(
        history_df, meters_df, min_day_readings=1, min_days=2
    )
    actual = collect_by_key(drops_df, *drops_df.columns)
    assert actual["tampered"] == (date(2026, 1, 17), 0.25, 0.25, True)
    assert actual["away"] == (date(2026, 1, 16), 0.4, 1.0, False)
    assert actual["steady"] == (date(2026, 1, 16), 1.0, 1.0, False)
