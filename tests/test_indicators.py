"""Tests for continuity, health, loss and incident indicators against hand-computed values."""

from datetime import date

from feederlake.plans import continuity, health, losses
from feederlake.plans.events import curate_events, kept_events
from feederlake.plans.incidents import cluster_outage_incidents
from feederlake.plans.readings import curate_readings
from feederlake.policy import Policy
from feederlake.schemas import RECLOSE
from tests.builders import (
    at,
    collect_by_key,
    make_event,
    raw_events,
    raw_readings,
    make_reading,
    table,
)


def make_curated_events(spark, rows):
    return curate_events(raw_events(spark, rows), table(spark, "substations"))


def test_dec_at_limit_has_red_status_but_is_not_a_violation(spark):
    events_df = make_curated_events(
        spark, [make_event("e", clientes_afetados=100, duracao_estimada_min=480)]
    )
    readings_df = raw_readings(
        spark, [make_reading(f"r{i}", cliente_id=f"C{i}") for i in range(100)]
    )
    row = continuity.monthly_continuity(events_df, readings_df).first()
    assert (row.tipo_area, row.dec_horas, row.fec_vezes) == ("URBANA", 8.0, 1.0)
    assert (row.semaforo_dec, row.semaforo_fec, row.violacao_alguma) == (
        "VERMELHO",
        "VERDE",
        False,
    )
    strict_policy = Policy(dec_limits={"URBANA": 7.5})
    assert (
        continuity.monthly_continuity(events_df, readings_df, strict_policy)
        .first()
        .violacao_dec
    )


def test_customer_count_uses_default_only_when_feeder_has_no_readings(spark):
    outages = [
        make_event(
            str(feeder_id),
            alimentador_id=feeder_id,
            clientes_afetados=10,
            duracao_estimada_min=60,
        )
        for feeder_id in ("unmetered", "nameless", None)
    ]
    readings = [
        make_reading("a", alimentador_id="nameless", cliente_id=None),
        make_reading("b", alimentador_id=None),
    ]
    monthly_df = continuity.monthly_continuity(
        make_curated_events(spark, outages), raw_readings(spark, readings)
    )
    assert collect_by_key(
        monthly_df, "alimentador_id", "total_clientes_conjunto", "dec_horas"
    ) == {
        "unmetered": (1000, 0.01),
        "nameless": (0, None),
        None: (1000, 0.01),
    }


def test_mtbf_is_computed_per_feeder_across_municipalities(spark):
    rows = [
        make_event("a", time=at(hours=0)),
        make_event("b", time=at(hours=6), municipio="Elsewhere"),
        make_event("c", time=at(hours=18)),
        make_event("untimed", time=None),
        make_event("no fault", RECLOSE, at(days=9)),
    ]
    reliability_df = health.compute_feeder_reliability(make_curated_events(spark, rows))
    actual = collect_by_key(
        reliability_df, "municipio", "total_falhas", "pares_falha", "mtbf_horas"
    )
    assert actual == {"Vila": (4, 2, 9.0), "Elsewhere": (1, 2, 9.0)}


def test_health_index_sums_five_component_scores(spark):
    faults = [
        make_event(
            f"e{i}",
            time=at(hours=12 * i),
            severidade="CRITICO" if i < 4 else "BAIXO",
            clientes_afetados=1000,
            duracao_estimada_min=96,
        )
        for i in range(10)
    ]
    row = health.compute_feeder_health(make_curated_events(spark, faults)).first()
    components = ("frequencia", "mttr", "criticos", "mtbf", "impacto")
    assert [row[f"score_{component}"] for component in components] == [
        24.0,
        15.0,
        16.0,
        7.5,
        8.0,
    ]
    assert (row.indice_saude, row.classificacao_saude) == (70.5, "NORMAL")


def test_rolling_health_counts_monday_midnight_event_from_next_monday(spark):
    weekly_df = health.compute_rolling_health(
        make_curated_events(spark, [make_event("e", time=at(days=4, hours=12))]),
        weeks=2,
    )
    changes = collect_by_key(weekly_df, "as_of", "index_change")
    assert changes == {date(2026, 1, 26): None, date(2026, 2, 2): 0.0}


def test_total_losses_sum_fraud_and_unsupplied_energy(spark):
    readings = [
        make_reading("suspect", 8.0, is_possivel_fraude=True),
        make_reading("peer", 100.0, medidor_id="M2"),
    ]
    outages = [
        make_event("here", clientes_afetados=1000, duracao_estimada_min=120),
        make_event(
            "unmetered",
            alimentador_id="S1-AL02",
            clientes_afetados=5,
            duracao_estimada_min=5,
        ),
    ]
    scored_df = curate_readings(raw_readings(spark, readings))
    [row] = losses.feeder_losses(
        make_curated_events(spark, outages), scored_df
    ).collect()
    assert (row.kwh_estimado_desviado, row.receita_perdida_fraude_rs) == (12.0, 3.0)
    assert (row.enf_kwh, row.enf_receita_perdida_rs) == (1000.0, 650.0)
    assert (row.total_perda_estimada_rs, row.nivel_risco_perda) == (653.0, "BAIXO")


def test_outages_cluster_transitively_across_adjacent_cells_within_30_minutes(spark):
    devices = [
        {"id": f"D{i}", "latitude": i / 20 - 0.075, "longitude": 0.0} for i in range(6)
    ]
    rows = [
        make_event("a", time=at(minutes=10), equipamento_id="D0"),
        make_event(
            "b", time=at(minutes=40), equipamento_id="D1", alimentador_id="S1-AL02"
        ),
        make_event("c", time=at(minutes=70), equipamento_id="D2", alimentador_id=None),
        make_event("late", time=at(minutes=100, microseconds=1), equipamento_id="D2"),
        make_event("far", time=at(minutes=70), equipamento_id="D4"),
        make_event("unlocated", equipamento_id="D9"),
    ]
    events_df = kept_events(raw_events(spark, rows))
    incidents_df = cluster_outage_incidents(
        events_df, table(spark, "equipment", devices)
    )
    actual = collect_by_key(
        incidents_df, "evento_id", "incident_id", "incident_outages", "incident_feeders"
    )
    assert actual == {
        **dict.fromkeys("abc", ("a", 3, 2)),
        "late": ("late", 1, 1),
        "far": ("far", 1, 1),
    }
