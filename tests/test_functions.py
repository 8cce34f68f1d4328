"""Boundary-value tests for column expressions."""

import math
from datetime import datetime
from decimal import Decimal
from functools import partial

from pyspark.sql.functions import col, struct

from feederlake.functions import events, meters, numeric, times
from feederlake.policy import Policy
from tests.builders import at, make_df


def assert_rule_cases(spark, input_types, rule, cases):
    """Assert that `rule` returns the expected value for each `(*inputs, expected)` case."""
    fields = {f"c{index}": data_type for index, data_type in enumerate(input_types)}
    input_df = make_df(spark, fields, [case[:-1] for case in cases])
    results = input_df.select(rule(*map(col, fields))).collect()
    assert [(*case[:-1], row[0]) for case, row in zip(cases, results)] == cases


def test_parse_time_assumes_utc_unless_offset_is_given(spark):
    cases = [
        ("2026-01-02T02:36:39.969909+00:00", datetime(2026, 1, 2, 2, 36, 39, 969909)),
        ("2026-01-02T02:36:39Z", datetime(2026, 1, 2, 2, 36, 39)),
        ("2026-01-02T22:36:39-03:00", datetime(2026, 1, 3, 1, 36, 39)),
        ("2026-01-02T02:36:39.5", datetime(2026, 1, 2, 2, 36, 39, 500000)),
        ("2026-01-02 02:36-0300", datetime(2026, 1, 2, 5, 36)),
        ("2026-01-02T02:36Z", datetime(2026, 1, 2, 2, 36)),
        ("2026-01-02", datetime(2026, 1, 2)),
        ("20260102T023639Z", datetime(2026, 1, 2, 2, 36, 39)),
        ("2026-01-02T02:36:39,5-03:00", datetime(2026, 1, 2, 5, 36, 39, 500000)),
    ]
    assert_rule_cases(spark, ["string"], times.parse_time, cases)


def test_parse_time_returns_null_for_invalid_iso_timestamps(spark):
    texts = [
        None,
        "",
        "no clock",
        "2026",
        "12:30:00",
        "2026-02-30T10:00:00Z",
        "31/01/2026 14h05",
    ]
    assert_rule_cases(
        spark, ["string"], times.parse_time, [(text, None) for text in texts]
    )


def test_calendar_features(spark):
    def build_feature_struct(timestamp):
        return struct(*times.calendar_features(timestamp, "hour").values())

    cases = [
        (at(hours=-12), (0, 4, "MADRUGADA")),
        (at(hours=-6), (6, 4, "MANHA")),
        (at(seconds=-1), (11, 4, "MANHA")),
        (at(days=4), (12, 1, "TARDE")),
        (at(hours=6), (18, 4, "NOITE")),
        (None, (None, None, "NOITE")),
    ]
    assert_rule_cases(spark, ["timestamp"], build_feature_struct, cases)


def test_is_weather_uses_three_valued_logic(spark):
    cases = [
        (5.0, 60.0, False),
        (5.1, None, True),
        (0.0, 60.1, True),
        (0.0, None, None),
    ]
    assert_rule_cases(spark, ["double", "double"], events.is_weather, cases)


def test_outage_class(spark):
    cases = [
        ("MANOBRA_PLANEJADA", True, "PLANEJADA"),
        ("MANOBRA_EMERGENCIAL", True, "EMERGENCIAL"),
        ("FALHA_EQUIPAMENTO", True, "CASO_FORTUITO"),
        ("INTERRUPCAO_INICIO", None, "NAO_PLANEJADA"),
        ("falha_equipamento", False, "INFORMATIVO"),
        (None, None, "INFORMATIVO"),
    ]
    assert_rule_cases(spark, ["string", "boolean"], events.outage_class, cases)


def test_criticality_caps_components_and_treats_null_metrics_as_worst_case(spark):
    cases = [
        ("CRITICO", 2000, 60, 41, 61.0),
        ("BAIXO", 0, 0, None, 15.0),
        ("ALTO", None, None, 0, 80.0),
        (None, 50_000, 999, 1, 55.3),
    ]
    assert_rule_cases(spark, ["string", "int", "int", "int"], events.criticality, cases)


def test_voltage_class_bounds_are_inclusive(spark):
    cases = [
        *((volts, 220.0, "ADEQUADA") for volts in (209.0, 231.0)),
        *((volts, 220.0, "PRECARIA") for volts in (198.0, 208.9, 242.0)),
        *((volts, 220.0, "CRITICA") for volts in (197.9, 242.1, None)),
        *((volts, 127.0, "ADEQUADA") for volts in (120.65, 133.35)),
        *((volts, 127.0, "PRECARIA") for volts in (114.3, 139.7)),
    ]
    assert_rule_cases(spark, ["double", "double"], meters.voltage_class, cases)


def test_anomaly_score(spark):
    cases = [(0.0, 0.0), (1.0, 33.3), (2.99, 99.7), (7.0, 100.0), (None, None)]
    assert_rule_cases(spark, ["double"], meters.anomaly_score, cases)


def test_fraud_score_sums_only_non_null_signals(spark):
    cases = [
        (0.0, 4.0, True, False, 79.9, 70),
        (3.0, 10.0, False, True, 80.0, 30),
        (None, None, None, None, None, 0),
    ]
    assert_rule_cases(
        spark,
        ["double", "double", "boolean", "boolean", "double"],
        meters.fraud_score,
        cases,
    )


def test_low_consumption_threshold_is_exclusive_despite_floating_point_error(spark):
    mean = 1.33 / 3
    noisy_means = [math.nextafter(mean, toward, steps=4) for toward in (0, 1)]
    cases = [(0.133, noisy_mean, False, False, 0.0, 0) for noisy_mean in noisy_means]
    cases += [(0.1329, noisy_mean, False, False, 0.0, 40) for noisy_mean in noisy_means]
    assert_rule_cases(
        spark,
        ["double", "double", "boolean", "boolean", "double"],
        meters.fraud_score,
        cases,
    )


def test_unknown_meter_types_fall_back_to_mean_tariff(spark):
    cases = [
        ("RURAL", Decimal("0.55")),
        ("rural", Decimal("0.65")),
        (None, Decimal("0.65")),
    ]
    assert_rule_cases(spark, ["string"], meters.tariff, cases)
    flat_rate_policy = Policy(tariffs={}, mean_tariff=0.7)
    assert_rule_cases(
        spark,
        ["string"],
        partial(meters.tariff, policy=flat_rate_policy),
        [("RURAL", Decimal("0.7"))],
    )


def test_rounded_mean_rounds_half_up(spark):
    # The floating-point mean of 0.7 and 0.2 is 0.44999999999999996, which would round down.
    values_df = make_df(spark, {"x": "double"}, [(0.7,), (0.2,), (None,)])
    assert values_df.agg(numeric.rounded_mean("x", 1)).first()[0] == 0.5


def test_aggregates_handle_decimal_overflow_and_non_finite_values(spark):
    rows = [
        (repr(x), value)
        for x in (2e16, 1e300, float("-inf"), float("nan"))
        for value in (1.0, x, None)
    ]
    grouped = make_df(spark, {"group": "string", "x": "double"}, rows).groupBy("group")
    sums = numeric.exact_sum("x"), numeric.rounded_sum("x", 2)
    doubled_means = numeric.exact_mean("x") * 2, numeric.rounded_mean("x", 2) * 2
    for group, *actual in grouped.agg(*sums, *doubled_means).collect():
        assert list(map(repr, actual)) == [group] * 4
