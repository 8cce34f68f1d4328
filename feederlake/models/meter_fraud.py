"""Predict meter tampering using field inspection results as labels."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    isnotnull,
    log,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

from feederlake.models.linear import fit_logistic, one_hot
from feederlake.operators.dedup import latest_per_key
from feederlake.plans.fraud import true_consumption
from feederlake.policy import READING_SLOT_SECONDS
from feederlake.schemas import INTERVAL_SOURCE, METER_TYPES
from feederlake.session import materialize

# A reading is underbilled when its ratio of billed to demand-implied energy is below this threshold.
# Ratios are capped so that a single register spike cannot dominate a meter's mean.
_UNDERBILLED_SHARE = 0.6
_MAX_SHARE = 2.0


def predict_fraud_risk(
    reading_deltas: DataFrame,
    meters: DataFrame,
    inspections: DataFrame,
    test_start: date,
) -> DataFrame:
    """Return each registered meter's predicted fraud `risk` and latest conclusive inspection result.

    Results on or after `test_start` are held out for evaluation and never used in training.
    """
    meter_features = _build_meter_features(reading_deltas)
    type_features = one_hot("tipo", METER_TYPES)
    feature_cols = [*meter_features.drop("medidor_id").columns, *type_features]
    features_df = materialize(
        meters.select("medidor_id", "tipo")
        .withColumns(type_features)
        .join(meter_features, "medidor_id", "left")
        .join(_get_latest_verdicts(inspections, test_start), "medidor_id", "left")
        .fillna("unlabelled", "data_split")
    )
    train_df = features_df.filter(col("data_split") == "train")
    model = fit_logistic(train_df, feature_cols, col("confirmed_fraud"))
    risk = model.probability().alias("risk")
    return features_df.select("medidor_id", "data_split", "confirmed_fraud", risk)


def _get_latest_verdicts(inspections: DataFrame, test_start: date) -> DataFrame:
    conclusive = inspections.filter(isnotnull("fraude_confirmada"))
    return latest_per_key(
        conclusive, ["medidor_id"], ["data_inspecao", "inspecao_id"]
    ).select(
        "medidor_id",
        when(col("data_inspecao") < test_start, "train")
        .otherwise("test")
        .alias("data_split"),
        col("fraude_confirmada").alias("confirmed_fraud"),
    )


def _build_meter_features(reading_deltas: DataFrame) -> DataFrame:
    """Aggregate per-meter flag rates and features comparing billed energy with measured demand."""
    is_interval_source = col("fonte_sistema") == INTERVAL_SOURCE
    interval_minutes = when(is_interval_source, READING_SLOT_SECONDS / 60).otherwise(
        col("intervalo_real_min")
    )
    billed_kw = try_divide(true_consumption() * 60, interval_minutes)
    billed_ratio = try_divide(billed_kw, "kw_demanda")
    capped_ratio = when(billed_ratio > _MAX_SHARE, _MAX_SHARE).when(
        billed_ratio >= 0, billed_ratio
    )
    flags = {
        "fraud_flags": col("is_possivel_fraude"),
        "anomaly_flags": col("is_anomalia_consumo"),
        "reversals": true_consumption() < 0,
    }
    return reading_deltas.groupBy("medidor_id").agg(
        *(sqrt(avg(flag.cast("int"))).alias(name) for name, flag in flags.items()),
        avg((billed_ratio < _UNDERBILLED_SHARE).cast("int")).alias("underbilled"),
        avg(capped_ratio).alias("billed_share"),
        stddev_samp(capped_ratio).alias("billed_share_spread"),
        avg(log(billed_kw)).alias("billed_power"),
        avg(log("kw_demanda")).alias("demand"),
    )
