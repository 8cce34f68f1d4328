"""Predict outage duration with a model trained on outages that have a matching end event."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expm1, greatest, isnull, least, lit, log1p, when

from feederlake.functions.events import is_severe, is_weather
from feederlake.models.linear import fit_linear, safe_log1p, one_hot
from feederlake.policy import DEFAULT_POLICY, Policy
from feederlake.schemas import AREA_TYPES, DEVICE_TYPES, OUTAGE_START
from feederlake.session import materialize


def predict_durations(
    timed_events: DataFrame,
    feeders: DataFrame,
    test_start: datetime,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Predict the duration (`predicted_min`) for each outage start in `plans.events.timed_events`.

    Closed outages starting at or after `test_start` are held out. The model is fitted on log
    duration, so it predicts a typical duration rather than a mean inflated by the longest outages.
    Measured durations never exceed the policy's pairing limit, so predictions are capped at it too.
    """
    feeder_attributes = feeders.selectExpr(
        "id AS alimentador_id", "tipo_area", "extensao_km", "ano_instalacao"
    )
    features = _build_features(policy)
    data_split = (
        when(isnull("duracao_real_min"), "unpaired")
        .when(col("ts_evento") < test_start, "train")
        .otherwise("test")
    )
    outage_starts = materialize(
        timed_events.filter(col("tipo_evento") == OUTAGE_START)
        .join(feeder_attributes, "alimentador_id", "left")
        .withColumns({"data_split": data_split, **features})
        .select("evento_id", "data_split", "duracao_real_min", *features)
    )
    train_df = outage_starts.filter(col("data_split") == "train")
    model = fit_linear(train_df, list(features), log1p("duracao_real_min"))
    max_minutes = policy.max_outage_seconds / 60
    predicted_minutes = least(
        greatest(expm1(model.score()), lit(0.0)), lit(max_minutes)
    )
    return outage_starts.withColumn("predicted_min", predicted_minutes).drop(*features)


def _build_features(policy: Policy) -> dict[str, Column]:
    """Build feature expressions from the data available when an outage starts."""
    return {
        "estimate": safe_log1p("duracao_estimada_min"),
        "customers": safe_log1p("clientes_afetados"),
        "grave": is_severe(),
        "rain": safe_log1p("precipitacao_mm"),
        "storm": is_weather(
            col("precipitacao_mm"), col("velocidade_vento_kmh"), policy
        ),
        "length": safe_log1p("extensao_km"),
        "feeder_age": policy.as_of_year - col("ano_instalacao"),
        **one_hot("tipo_area", AREA_TYPES),
        **one_hot("tipo_equipamento", DEVICE_TYPES),
    }
