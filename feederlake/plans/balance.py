"""Measured energy losses: feeder energy balance and per-meter consumption drops."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    greatest,
    isnotnull,
    least,
    row_number,
    when,
)

from feederlake.functions.basics import fill_null
from feederlake.functions.numeric import percent
from feederlake.functions.times import time_bucket_index, utc_date
from feederlake.operators.dedup import first_per_key, latest_per_key
from feederlake.operators.joins import null_safe_join
from feederlake.operators.ordered import compute_exact_medians
from feederlake.plans.fraud import true_consumption
from feederlake.policy import DEFAULT_POLICY, READING_SLOT_SECONDS, Policy
from feederlake.schemas import INTERVAL_SOURCE
from feederlake.session import materialize

_TIE_TOLERANCE = 1e-9


def feeder_energy_balance(
    head_energy: DataFrame, readings: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute injected minus metered energy per feeder, along with the estimated fraud loss.

    Only 15-minute slots with a valid feeder-head measurement are compared. Measurements are
    deduplicated to the latest per metering point and timestamp. Consumption that is negative, or
    derived from a negative previous register value, is excluded.
    """
    injected = (
        latest_per_key(head_energy, ["ponto_id", "ts_medicao"], ["medicao_id"])
        .filter(isnotnull("alimentador_id") & (col("kwh_injetado") >= 0))
        .groupBy(
            "alimentador_id",
            time_bucket_index(col("ts_medicao"), READING_SLOT_SECONDS).alias("slot"),
        )
        .agg(F.sum("kwh_injetado").alias("kwh"))
    )
    injected = materialize(injected)
    is_register_delta = ~col("fonte_sistema").eqNullSafe(INTERVAL_SOURCE)
    is_valid = (true_consumption() >= 0) & ~(
        is_register_delta & (col("kwh_ativo_anterior") < 0)
    )
    diverted_kwh = when(
        col("is_suspeita_fraude"), col("delta_kwh_ajustado") * policy.diverted_factor
    )
    metered = (
        readings.filter(isnotnull("medidor_id"))
        .withColumn("slot", time_bucket_index(col("ts_leitura"), READING_SLOT_SECONDS))
        .join(injected, ["alimentador_id", "slot"], "left_semi")
        .groupBy("alimentador_id")
        .agg(
            count_distinct("medidor_id").alias("meters"),
            F.sum(when(is_valid, true_consumption())).alias("metered_kwh"),
            F.sum(diverted_kwh).alias("estimated_loss_kwh"),
        )
    )
    feeder_totals = injected.groupBy("alimentador_id").agg(
        count("*").alias("slots"), F.sum("kwh").alias("injected_kwh")
    )
    loss = col("injected_kwh") - fill_null("metered_kwh", 0)
    return feeder_totals.join(metered, "alimentador_id", "left").select(
        "alimentador_id",
        "slots",
        fill_null("meters", 0).alias("meters"),
        "injected_kwh",
        fill_null("metered_kwh", 0).alias("metered_kwh"),
        loss.alias("loss_kwh"),
        percent(loss, col("injected_kwh")).alias("loss_pct"),
        fill_null("estimated_loss_kwh", 0).alias("estimated_loss_kwh"),
    )


def detect_sustained_consumption_drops(
    history: DataFrame,
    meters: DataFrame,
    min_day_readings: int = 48,
    min_days: int = 7,
    drop_ratio: float = 0.6,
) -> DataFrame:
    """Find each meter's change point (lowest after/before ratio) and flag sustained drops.

    Consumption is normalized by the daily median for the meter type to remove weather and weekday
    effects. A drop is sustained if the last `min_days` are also low, ruling out temporary absences.
    Readings are aggregated by day first, so each window partition holds at most one row per day.
    """
    forward_window = Window.partitionBy("medidor_id").orderBy("day")
    reverse_window = Window.partitionBy("medidor_id").orderBy(desc("day"))
    splits = _compute_relative_daily_consumption(
        history, meters, min_day_readings
    ).withColumns(
        {
            "days_before": row_number().over(forward_window) - 1,
            "baseline": avg("level").over(
                forward_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "days_left": row_number().over(reverse_window),
            "rest": avg("level").over(reverse_window),
        }
    )
    meter_window = Window.partitionBy("medidor_id")
    recent_mean = F.max(when(col("days_left") == min_days, col("rest"))).over(
        meter_window
    )
    candidates = (
        splits.withColumn("recent", recent_mean)
        .filter((least("days_before", "days_left") >= min_days) & (col("baseline") > 0))
        .selectExpr(
            "medidor_id",
            "day AS change_day",
            "rest / baseline AS ratio",
            "recent / baseline AS recent_ratio",
        )
        .withColumn("least", F.min("ratio").over(meter_window))
    )
    largest_drops = candidates.filter(
        col("ratio") <= col("least") + _TIE_TOLERANCE
    ).drop("least")
    return first_per_key(largest_drops, ["medidor_id"], ["change_day"]).withColumn(
        "lasting_drop", greatest("ratio", "recent_ratio") <= drop_ratio
    )


def _compute_relative_daily_consumption(
    history: DataFrame, meters: DataFrame, min_day_readings: int
) -> DataFrame:
    """Divide each meter's daily mean by its type's daily median, for days with enough readings."""
    readings = history.filter(isnotnull("medidor_id"))
    daily_usage = materialize(
        latest_per_key(readings, ["medidor_id", "ts_leitura"], ["registro_id"])
        .filter((col("kwh_intervalo") >= 0) & ~fill_null("is_leitura_estimada", False))
        .groupBy("medidor_id", utc_date(col("ts_leitura")).alias("day"))
        .agg(avg("kwh_intervalo").alias("use"), count("*").alias("readings"))
        .filter(col("readings") >= min_day_readings)
        .join(meters.select("medidor_id", "tipo"), "medidor_id", "left")
    )
    medians = compute_exact_medians(daily_usage, "use", ["tipo", "day"]).filter(
        col("median") != 0
    )
    return null_safe_join(daily_usage, medians, ["tipo", "day"], "inner").selectExpr(
        "medidor_id", "day", "use / median AS level"
    )
