"""Tests for approximate aggregates against exact results, and for models against held-out data."""

import math
import statistics
from bisect import bisect_left, bisect_right
from datetime import date

import pytest
from pyspark.sql.functions import col

from feederlake.grid import Grid
from feederlake.models.feeder_faults import predict_fault_risk
from feederlake.models.linear import fit_linear, fit_logistic
from feederlake.models.meter_fraud import predict_fraud_risk
from feederlake.models.outage_duration import predict_durations
from feederlake.plans.events import timed_events
from feederlake.plans.readings import differenced_readings
from feederlake.queries import events_sql, forecasts, quality, readings, readings_sql
from feederlake.schemas import OUTAGE_END, OUTAGE_START
from tests.builders import (
    NOON,
    at,
    collect_by_key,
    make_event,
    make_df,
    raw_events,
    raw_readings,
    make_reading,
    table,
)
from tests.compare import run_sql


@pytest.fixture(scope="module")
def large_folder(data_root):
    """Return the path to a dataset large enough to measure accuracy."""
    return str(data_root / "sf0.1")


@pytest.fixture(params=["large_folder", "awkward_folder"])
def any_folder(request):
    return request.getfixturevalue(request.param)


def concordance(labeled_scores):
    """Return ROC AUC: the fraction of (positive, negative) pairs ranked correctly, with ties as 0.5."""
    positives = [risk for label, risk in labeled_scores if label]
    negatives = [risk for label, risk in labeled_scores if not label]
    return statistics.fmean(
        (p > n) + (p == n) / 2 for p in positives for n in negatives
    )


def test_approx_customer_counts_are_within_five_percent(spark, any_folder):
    group_key_by_level = {
        "feeder": "alimentador_id",
        "substation": "subestacao_id",
        "region": "regional",
        "network": "NULL",
    }
    query = " UNION ALL ".join(
        f"""SELECT '{level}', {group_key}, count(*), count(DISTINCT cliente_id)
            FROM meter_readings WHERE cliente_id IS NOT NULL GROUP BY ALL"""
        for level, group_key in group_key_by_level.items()
    )
    expected = {
        (level, node): (row_count, pytest.approx(customer_count, rel=0.05, abs=2))
        for level, node, row_count, customer_count in run_sql(query, any_folder)[1]
    }
    estimates = quality.approx_customer_base(spark, any_folder).collect()
    assert {row[:2]: row[2:] for row in estimates} == expected


def test_approx_voltage_percentiles_are_observed_values_within_rank_tolerance(
    spark, any_folder
):
    query = f"""SELECT alimentador_id, list_sort(list(tensao_v / tensao_nominal_v))
                    FROM ({readings_sql.CURATED_READINGS}) WHERE tensao_v IS NOT NULL GROUP BY 1"""
    values_by_feeder = dict(run_sql(query, any_folder)[1])
    for row in readings.approx_voltage_percentiles(spark, any_folder).collect():
        values = values_by_feeder.pop(row.alimentador_id)
        assert (row.readings, row.lowest, row.highest) == (
            len(values),
            values[0],
            values[-1],
        )
        tolerance = 0.001 * len(values) + 1
        for quantile, estimate in ((0.01, row.p01), (0.5, row.p50), (0.99, row.p99)):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
            )
    assert not values_by_feeder


def test_fault_risk_meets_auc_threshold_on_future_faults(spark, large_folder):
    rows = forecasts.predict_feeder_faults(spark, large_folder).collect()
    query = f"""
        SELECT id, count(ts_evento) > 0 FROM feeders LEFT JOIN ({events_sql.DEDUPLICATED_EVENTS})
          ON alimentador_id = id AND tipo_evento = 'FALHA_EQUIPAMENTO'
         AND ts_evento >= '2026-02-15' AND ts_evento < '2026-03-01' GROUP BY id"""
    assert sorted(row[:2] for row in rows) == sorted(run_sql(query, large_folder)[1])
    assert all(0 <= row.risk <= 1 for row in rows)
    assert concordance([(row.failed, row.risk) for row in rows]) >= 0.70


def test_fraud_risk_meets_auc_threshold_on_held_out_inspections(spark, large_folder):
    rows = forecasts.detect_meter_fraud(spark, large_folder).collect()
    assert len(rows) == Grid(spark, large_folder).table("meters").count()
    assert all(0 <= row.risk <= 1 for row in rows)
    held_out = [
        (row.confirmed_fraud, row.risk) for row in rows if row.data_split == "test"
    ]
    assert concordance(held_out) >= 0.78


def test_predicted_durations_beat_median_baseline_on_held_out_outages(
    spark, large_folder
):
    rows = forecasts.predict_outage_duration(spark, large_folder).collect()
    assert all(0 <= row.predicted_min < math.inf for row in rows)
    median = statistics.median(
        row.duracao_real_min for row in rows if row.data_split == "train"
    )
    held_out = [row for row in rows if row.data_split == "test"]
    total_abs_error = sum(
        abs(row.predicted_min - row.duracao_real_min) for row in held_out
    )
    assert total_abs_error <= 0.9 * sum(
        abs(median - row.duracao_real_min) for row in held_out
    )


def test_fault_risk_ignores_rows_arriving_after_cutoff(spark):
    history = [
        make_event(f"e{d}", time=at(days=-d), _kafka_timestamp=at(days=-d))
        for d in range(1, 70)
    ]
    late_event = make_event(
        "e3", time=at(days=-3), alimentador_id="quiet", _kafka_timestamp=NOON
    )
    feeders_df = table(spark, "feeders", [{"id": "S1-AL01"}, {"id": "quiet"}])
    dimension_dfs = feeders_df, table(spark, "equipment"), table(spark, "substations")
    before, after = (
        collect_by_key(
            predict_fault_risk(raw_events(spark, rows), *dimension_dfs, NOON),
            "alimentador_id",
            "risk",
        )
        for rows in (history, [*history, late_event])
    )
    assert before == after
    assert before["S1-AL01"] > before["quiet"]


def test_years_old_faults_still_increase_feeder_risk(spark):
    def make_faults(feeder_id, days_ago):
        return [
            make_event(
                f"{feeder_id}{d}",
                time=at(days=-d),
                _kafka_timestamp=at(days=-d),
                alimentador_id=feeder_id,
            )
            for d in days_ago
        ]

    feeders_df = table(
        spark,
        "feeders",
        [{"id": feeder_id} for feeder_id in ("failing", "once failing", "quiet")],
    )
    history_df = raw_events(
        spark,
        make_faults("failing", range(1, 900, 5))
        + make_faults("once failing", range(800, 900)),
    )
    predictions_df = predict_fault_risk(
        history_df,
        feeders_df,
        table(spark, "equipment"),
        table(spark, "substations"),
        NOON,
        2,
    )
    risk_by_feeder = collect_by_key(predictions_df, "alimentador_id", "risk")
    assert (
        risk_by_feeder["failing"]
        > risk_by_feeder["once failing"]
        > risk_by_feeder["quiet"]
    )


def test_held_out_labels_do_not_leak_into_fraud_risk(spark):
    flags = {"caught": True, "cleared": False, "held out": True}
    rows = [
        make_reading(meter_id, medidor_id=meter_id, is_possivel_fraude=flag)
        for meter_id, flag in flags.items()
    ]
    deltas_df = differenced_readings(raw_readings(spark, rows))
    meters_df = table(
        spark, "meters", [{"medidor_id": meter_id} for meter_id in (*flags, "silent")]
    )

    def score_meters(held_out_label):
        inspection_rows = [
            (1, "caught", date(2026, 3, 1), False),
            (2, "caught", date(2026, 3, 1), True),
            (3, "caught", date(2026, 3, 25), None),
            (4, "cleared", date(2026, 3, 19), False),
            (5, "held out", date(2026, 3, 20), held_out_label),
        ]
        inspections_df = table(spark, "meter_inspections", inspection_rows)
        predictions_df = predict_fraud_risk(
            deltas_df, meters_df, inspections_df, date(2026, 3, 20)
        )
        return collect_by_key(predictions_df, "medidor_id", "data_split", "risk")

    actual = score_meters(True)
    assert actual == score_meters(False)
    splits = [actual[meter_id][0] for meter_id in (*flags, "silent")]
    assert splits == ["train", "train", "test", "unlabelled"]
    assert actual["held out"][1] > actual["cleared"][1]


def test_held_out_durations_do_not_leak_into_predictions(spark):
    def make_outage(event_id, day, estimated_minutes, actual_minutes):
        start = make_event(
            event_id, OUTAGE_START, at(days=day), duracao_estimada_min=estimated_minutes
        )
        return [
            start,
            make_event(
                f"{event_id} end", OUTAGE_END, at(days=day, minutes=actual_minutes)
            ),
        ]

    def predict(held_out_minutes):
        history = [
            row for d in range(1, 60) for row in make_outage(f"past{d}", -d, d, 3 * d)
        ]
        malformed_event = make_event(
            None, OUTAGE_START, None, duracao_estimada_min=None, clientes_afetados=-1
        )
        rows = [
            *history,
            *make_outage("held out", 0, 30, held_out_minutes),
            malformed_event,
        ]
        durations_df = timed_events(raw_events(spark, rows))
        predictions_df = predict_durations(durations_df, table(spark, "feeders"), NOON)
        return collect_by_key(
            predictions_df, "evento_id", "data_split", "predicted_min"
        )

    actual = predict(5)
    assert actual == predict(300)
    assert actual["held out"] == ("test", pytest.approx(90, rel=0.1))
    assert actual[None][0] == "unpaired"
    assert actual["past1"][1] < actual[None][1] < actual["past59"][1]


@pytest.mark.parametrize(
    ("labels", "rate"), [([], 0.5), ([True, True], 0.75), ([False], 1 / 3)]
)
def test_logistic_model_predicts_smoothed_base_rate_when_class_is_missing(
    spark, labels, rate
):
    train_df = make_df(
        spark, {"x": "double", "y": "boolean"}, [(1.0, label) for label in labels]
    )
    model = fit_logistic(train_df, ["x"], col("y"))
    assert spark.range(1).select(model.probability()).first()[0] == pytest.approx(rate)


def test_null_and_non_finite_features_are_imputed_with_training_mean(spark):
    fields = {"x": "double", "y": "double"}
    model = fit_linear(
        make_df(spark, fields, [(x, 2 * x) for x in range(101)]), ["x"], col("y")
    )
    invalid_df = make_df(spark, fields, [(x, None) for x in (None, math.nan, math.inf)])
    assert [
        row[0] for row in invalid_df.select(model.score()).collect()
    ] == pytest.approx([100] * 3)
