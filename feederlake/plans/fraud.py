"""Detailed analyses of suspected fraud for meter inspection teams."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, struct, when

from feederlake.functions.meters import clamp_delta, tariff
from feederlake.functions.times import day_period
from feederlake.operators.ordered import with_preceding_sum
from feederlake.operators.peers import compute_sigma_clipped_baselines
from feederlake.plans.readings import METER_ORDER, PEER_KEY, meter_series, with_scores
from feederlake.policy import DEFAULT_POLICY, Policy
from feederlake.schemas import INTERVAL_SOURCE


def true_consumption() -> Column:
    """Return the energy used since the previous reading, for both interval and cumulative meters.

    Returns null for a cumulative register's initial value, which is not consumption.
    """
    is_interval_meter = col("fonte_sistema") == INTERVAL_SOURCE
    return when(is_interval_meter, col("kwh_ativo")).when(
        isnotnull("kwh_ativo_anterior"), col("delta_kwh")
    )


def compute_interval_aware_scores(readings_with_deltas: DataFrame) -> DataFrame:
    """Compute fraud scores on `true_consumption` against peers in the same period of the day.

    Standard scoring treats every meter as cumulative, so an interval meter looks tampered with
    whenever its consumption drops. `was_suspect` holds the standard flag for comparison.
    """
    standard_scores = with_scores(readings_with_deltas).withColumns(
        {
            "was_suspect": col("is_suspeita_fraude"),
            "consumption_kwh": true_consumption(),
            "periodo_dia": day_period(col("ts_leitura")),
        }
    )
    corrected = standard_scores.withColumns(clamp_delta(col("consumption_kwh")))
    return with_scores(corrected, [*PEER_KEY, "periodo_dia"]).select(
        "leitura_id",
        "medidor_id",
        "consumption_kwh",
        "score_anomalia",
        "score_fraude",
        "is_suspeita_fraude",
        "was_suspect",
    )


def find_suspect_meters(
    readings: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Aggregate fraud metrics for each meter with at least one suspect reading."""
    is_suspect = col("is_suspeita_fraude")
    price = tariff(col("tipo_medidor"), policy).cast("double")
    unbilled_revenue = col("delta_kwh_ajustado") * policy.unbilled_factor * price

    # Gaps and islands: consecutive suspect readings share a running count of non-suspect readings.
    meter_readings = readings.filter(isnotnull("medidor_id")).select(
        "medidor_id",
        "cliente_id",
        *METER_ORDER,
        *PEER_KEY,
        is_suspect,
        "score_fraude",
        "delta_kwh_ajustado",
    )
    readings_with_run_ids = with_preceding_sum(
        meter_readings, "run", (~is_suspect).cast("int"), meter_series()
    )
    run_stats = readings_with_run_ids.groupBy(
        "medidor_id", when(is_suspect, col("run"))
    ).agg(
        F.max(struct(*METER_ORDER, "alimentador_id", "cliente_id")).alias("latest"),
        count("*").alias("rows"),
        count_if(is_suspect).alias("suspects"),
        F.max("score_fraude").alias("score"),
        F.max(when(is_suspect, col("ts_leitura"))).alias("suspect_at"),
        F.sum(when(is_suspect, unbilled_revenue)).alias("revenue"),
    )
    meter_stats = run_stats.groupBy("medidor_id").agg(
        F.max("latest").alimentador_id.alias("alimentador_id"),
        F.max("latest").cliente_id.alias("cliente_id"),
        F.sum("rows").alias("readings"),
        F.sum("suspects").alias("suspect_readings"),
        F.max("suspects").alias("longest_run"),
        F.max("score").alias("max_score"),
        F.max("suspect_at").alias("last_suspect_at"),
        F.sum("revenue").alias("lost_revenue"),
    )
    return meter_stats.filter(col("suspect_readings") > 0)


def compute_clipped_peer_baselines(readings_with_deltas: DataFrame) -> DataFrame:
    """Compute peer consumption baselines, excluding outliers such as initial register values."""
    baselines = compute_sigma_clipped_baselines(
        readings_with_deltas, "delta_kwh_ajustado", PEER_KEY
    )
    return baselines.withColumnsRenamed(
        {
            "size": "readings",
            "passes": "rounds",
            "mean": "mean_kwh",
            "stddev": "stddev_kwh",
        }
    )
