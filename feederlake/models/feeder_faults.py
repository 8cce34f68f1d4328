"""Predict the near-term risk of an equipment fault on each feeder."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    log,
    unix_micros,
    when,
)

from feederlake.functions.basics import fill_null
from feederlake.functions.events import is_failure
from feederlake.functions.times import DAY_SECONDS, MICROS_PER_SECOND
from feederlake.models.linear import fit_logistic, safe_log1p
from feederlake.plans.events import kept_events
from feederlake.schemas import FAULT
from feederlake.session import materialize

HORIZON_DAYS = 14
TRAINING_PERIODS = 4


def predict_fault_risk(
    raw_events: DataFrame,
    feeders: DataFrame,
    equipment: DataFrame,
    substations: DataFrame,
    cutoff: datetime,
    training_periods: int = TRAINING_PERIODS,
) -> DataFrame:
    """Predict each registered feeder's `risk` of a fault in the two weeks from `cutoff`.

    Only rows that reached the broker before the cutoff are used, preventing leakage from later
    corrections. Each feeder has at most `training_periods` training examples, one per preceding
    two-week period. Features use all history before each forecast origin.
    """
    known_events = kept_events(raw_events.filter(col("_kafka_timestamp") < cutoff))
    event_counts = materialize(_count_events_by_period(known_events, cutoff))
    first_period = event_counts.agg(F.min("first_heard")).first()[0] or 0
    origins = [
        period for period in range(-training_periods, 0) if period > first_period
    ] + [0]

    features_df = (
        _build_registry_features(feeders, equipment, substations, cutoff.year)
        .withColumn("origin", explode(lit(origins)))
        .join(
            _build_history_features(event_counts, origins),
            ["alimentador_id", "origin"],
            "left",
        )
    )
    observed_periods = greatest(col("origin") - first_period, lit(1))
    rate_features = {
        n: log((fill_null(n, 0) + 1) / observed_periods)
        for n in ("events", "failures", "faults")
    }
    recent_features = {"recent_failures": safe_log1p(fill_null("recent_failures", 0))}
    features_df = materialize(features_df.withColumns(rate_features | recent_features))

    feature_cols = features_df.drop("alimentador_id", "origin", "coming_faults").columns
    has_fault = fill_null("coming_faults", 0) > 0
    model = fit_logistic(features_df.filter(col("origin") < 0), feature_cols, has_fault)
    scoring_df = features_df.filter(col("origin") == 0)
    return scoring_df.select("alimentador_id", model.probability().alias("risk"))


def with_outcome(
    predictions: DataFrame, events: DataFrame, cutoff: datetime
) -> DataFrame:
    """Join each feeder's predicted risk to its actual `failed` outcome for backtesting."""
    faults = events.filter(
        (col("tipo_evento") == FAULT) & (_period_index("ts_evento", cutoff) == 0)
    )
    failed_feeders = faults.select(
        "alimentador_id", lit(True).alias("failed")
    ).distinct()
    labelled_df = predictions.join(failed_feeders, "alimentador_id", "left").fillna(
        False, "failed"
    )
    return labelled_df.select("alimentador_id", "failed", "risk")


def _period_index(timestamp_col: str, cutoff: datetime) -> Column:
    """Return the period index: 0 for the two weeks from `cutoff`, -1 for the previous two, etc."""
    micros_since_cutoff = unix_micros(timestamp_col) - unix_micros(lit(cutoff))
    return floor(micros_since_cutoff / (HORIZON_DAYS * DAY_SECONDS * MICROS_PER_SECOND))


def _count_events_by_period(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Aggregate event counts by feeder and period."""
    return events.groupBy(
        "alimentador_id", _period_index("ts_evento", cutoff).alias("period")
    ).agg(
        count("*").alias("events"),
        count_if(is_failure()).alias("failures"),
        count_if(col("tipo_evento") == FAULT).alias("faults"),
        F.min(_period_index("_kafka_timestamp", cutoff)).alias("first_heard"),
    )


def _build_history_features(event_counts: DataFrame, origins: list[int]) -> DataFrame:
    """Sum each feeder's event counts before each origin period, and its faults during that period."""
    lag = col("origin") - col("period")

    def sum_if(count_col: str, condition: Column) -> Column:
        return F.sum(when(condition, col(count_col)))

    return (
        event_counts.withColumn("origin", explode(lit(origins)))
        .groupBy("alimentador_id", "origin")
        .agg(
            *(sum_if(n, lag > 0).alias(n) for n in ("events", "failures", "faults")),
            sum_if("failures", lag.between(1, 2)).alias("recent_failures"),
            sum_if("faults", lag == 0).alias("coming_faults"),
        )
    )


def _build_registry_features(
    feeders: DataFrame, equipment: DataFrame, substations: DataFrame, as_of_year: int
) -> DataFrame:
    device_stats = equipment.groupBy(col("alimentador_id").alias("id")).agg(
        count("*").alias("devices"), avg("ano_fabricacao").alias("made")
    )
    return (
        feeders.join(device_stats, "id", "left")
        .join(substations, col("subestacao_id") == col("se_id"), "left")
        .select(
            col("id").alias("alimentador_id"),
            safe_log1p("extensao_km").alias("length"),
            safe_log1p(fill_null("devices", 0)).alias("devices"),
            (as_of_year - col("ano_instalacao")).alias("feeder_age"),
            (as_of_year - col("made")).alias("device_age"),
            (as_of_year - col("se_ano_instalacao")).alias("substation_age"),
        )
    )
