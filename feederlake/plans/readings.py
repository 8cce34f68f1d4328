"""Build the curated reading table: consumption, supply quality, anomaly and fraud scores."""

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    month,
    struct,
    when,
    xxhash64,
)

from feederlake import policy as rules
from feederlake.functions import meters
from feederlake.functions.basics import bucket_by_lower_bound
from feederlake.functions.times import (
    HOUR_SECONDS,
    calendar_features,
    minutes_between,
    parse_time,
    time_bucket_index,
    utc_date,
)
from feederlake.operators.lookups import materialize_lookup
from feederlake.operators.ordered import SeriesSpec, with_previous
from feederlake.operators.peers import with_peer_zscore
from feederlake.plans.raw import get_latest_records, get_latest_full_records
from feederlake.schemas import FEEDER_KEY, LAYOUT_VERSION, READINGS

METER_ORDER = ("ts_leitura", "leitura_id")
PEER_KEY = ("alimentador_id", "tipo_medidor")

# Time range of a single meter's series that a task scans at once.
TIME_BUCKET_SECONDS = 3 * HOUR_SECONDS
# Target number of full-width rows that a task sorts in memory (about 150 MB).
TASK_ROWS = 250_000

# Columns of `kept_readings` required by indicators, reports and models.
ANALYSED_FIELDS = (
    "leitura_id",
    "medidor_id",
    "cliente_id",
    "tipo_medidor",
    *FEEDER_KEY,
    "kwh_ativo",
    "kw_demanda",
    "tensao_v",
    "fator_potencia",
    "is_anomalia_consumo",
    "is_possivel_fraude",
    "ts_leitura",
    "fonte_sistema",
)
DELTA_COLUMNS = (
    "intervalo_real_min",
    "delta_kwh",
    "is_delta_negativo",
    "delta_kwh_ajustado",
)
CURATED_COLUMNS = (
    *READINGS.raw_fields,
    "ts_leitura",
    *DELTA_COLUMNS,
    "tensao_nominal_v",
    "classe_tensao_aneel",
    "desvio_tensao_pct",
    "score_anomalia",
    "faixa_anomalia",
    "score_fraude",
    "is_suspeita_fraude",
    "nivel_suspeita",
    "hora_leitura",
    "dia_semana",
    "mes_leitura",
    "periodo_dia",
    "classe_fp",
    "silver_processado_em",
    "versao_silver",
)


def curate_readings(raw: DataFrame) -> DataFrame:
    """Deduplicate readings and add consumption, supply quality, anomaly and fraud scores.

    The output is partitioned by substation. `raw` is scanned several times, so it must be
    materialized.
    """
    deduplicated = deduplicate_full_readings(raw)
    return finalize_curated_readings(
        with_scores(with_deltas_by_substation(deduplicated, census=raw))
    )


def finalize_curated_readings(scored: DataFrame) -> DataFrame:
    """Convert scored readings to curated rows, deferring row-level columns until after shuffles."""
    audit_columns = {
        "silver_processado_em": col("_ingest_timestamp"),
        "versao_silver": lit(LAYOUT_VERSION),
    }
    enriched = with_calendar(with_supply_quality(scored))
    return enriched.withColumns(audit_columns).selectExpr(*CURATED_COLUMNS)


def kept_readings(raw: DataFrame) -> DataFrame:
    """Return the latest record for each reading, with its timestamp parsed into `ts_leitura`."""
    return get_latest_records(_with_reading_timestamp(raw), READINGS)


def deduplicate_full_readings(raw: DataFrame) -> DataFrame:
    """Deduplicate like `kept_readings`, for a materialized table when all columns are needed."""
    return _with_reading_timestamp(get_latest_full_records(raw, READINGS))


def _with_reading_timestamp(raw: DataFrame) -> DataFrame:
    return raw.withColumn("ts_leitura", parse_time(col("timestamp_leitura")))


def with_calendar(readings: DataFrame) -> DataFrame:
    """Add the hour, weekday, month and period of the day."""
    reading_ts = col("ts_leitura")
    month_feature = {"mes_leitura": month(utc_date(reading_ts))}
    return readings.withColumns(
        calendar_features(reading_ts, "hora_leitura") | month_feature
    )


def with_supply_quality(readings: DataFrame) -> DataFrame:
    """Add the nominal voltage, voltage class, voltage deviation and power factor class."""
    voltage = col("tensao_v")
    nominal_voltage = col("tensao_nominal_v")
    enriched = readings.withColumn(
        "tensao_nominal_v", meters.nominal_voltage(col("tipo_medidor"))
    )
    return enriched.withColumns(
        {
            "classe_tensao_aneel": meters.voltage_class(voltage, nominal_voltage),
            "desvio_tensao_pct": meters.voltage_deviation(voltage, nominal_voltage),
            "classe_fp": bucket_by_lower_bound(
                col("fator_potencia"), rules.POWER_FACTOR_CLASSES
            ),
        }
    )


def differenced_readings(raw: DataFrame) -> DataFrame:
    """Select `ANALYSED_FIELDS` from `kept_readings` and add consumption deltas."""
    return with_deltas(kept_readings(raw).select(*ANALYSED_FIELDS))


def scored_readings(raw: DataFrame) -> DataFrame:
    """Return `differenced_readings` with scores, supply quality and calendar features."""
    return with_calendar(with_supply_quality(with_scores(differenced_readings(raw))))


def meter_series() -> SeriesSpec:
    """Return the spec that partitions readings by meter and orders them chronologically."""
    return SeriesSpec(
        ["medidor_id"],
        METER_ORDER,
        time_bucket_index(col("ts_leitura"), TIME_BUCKET_SECONDS),
    )


def with_deltas_by_substation(readings: DataFrame, census: DataFrame) -> DataFrame:
    """Apply `with_deltas` to full-width rows in one shuffle that also partitions them for writing.

    Each meter is assigned to its most frequently reported substation, and only skewed meters are
    split into time buckets. Both decisions use row counts from `census`, which must be a superset
    of `readings`.
    """
    meter_hash = xxhash64("medidor_id")
    by_meter_substation = census.groupBy(
        meter_hash.alias("_meter"), xxhash64("subestacao_id").alias("place")
    )
    counts_by_meter = by_meter_substation.count().groupBy("_meter")
    meter_stats = materialize_lookup(
        counts_by_meter.agg(
            max_by("place", "count").alias("_home"), F.sum("count").alias("_rows")
        )
    )
    total_rows = meter_stats.agg(F.sum("_rows")).first()[0] or 0
    parallelism = readings.sparkSession.sparkContext.defaultParallelism
    series_spec = replace(
        meter_series(),
        stretch=when(col("_rows") > TASK_ROWS // 10, meter_series().stretch),
        home=["_home"],
        tasks=max(parallelism, math.ceil(total_rows / TASK_ROWS)),
    )
    joined = readings.join(meter_stats, meter_hash == col("_meter"), "left").drop(
        "_meter"
    )
    return with_deltas(joined, series_spec).drop("_home", "_rows")


def with_deltas(
    readings: DataFrame, series_spec: SeriesSpec | None = None
) -> DataFrame:
    """Add the energy delta and elapsed minutes since the meter's previous reading.

    Without a previous value, `kwh_ativo_anterior` is null and the delta is the register value.
    The rows are materialized once in the shared directory, so later reads do not recompute them.
    """
    lag_values = struct("kwh_ativo", "ts_leitura")
    lagged = with_previous(
        readings, "_previous", lag_values, series_spec or meter_series()
    )
    kwh = col("kwh_ativo")
    previous = col("_previous")
    delta_kwh = F.round(kwh - previous.kwh_ativo, 4)
    readings_with_deltas = lagged.withColumns(
        {
            "kwh_ativo_anterior": previous.kwh_ativo,
            "intervalo_real_min": minutes_between(
                previous.ts_leitura, col("ts_leitura")
            ),
            "delta_kwh": coalesce(delta_kwh, kwh),
        }
    )
    return readings_with_deltas.withColumns(meters.clamp_delta(col("delta_kwh"))).drop(
        "_previous"
    )


def with_scores(
    readings_with_deltas: DataFrame, peers: Sequence[str] = PEER_KEY
) -> DataFrame:
    """Add anomaly and fraud scores using the all-time consumption baseline per `peers` group."""
    readings_with_zscores = with_peer_zscore(
        readings_with_deltas, "delta_kwh_ajustado", peers
    )
    anomaly_score = col("score_anomalia")
    fraud_score = col("score_fraude")
    fraud_score_expr = meters.fraud_score(
        consumption=col("delta_kwh_ajustado"),
        peer_mean=col("peer_mean"),
        ran_backwards=col("is_delta_negativo"),
        flagged=col("is_possivel_fraude"),
        anomaly=anomaly_score,
    )
    return (
        readings_with_zscores.withColumn(
            "score_anomalia", meters.anomaly_score(col("z_score"))
        )
        .withColumn("score_fraude", fraud_score_expr)
        .withColumns(
            {
                "faixa_anomalia": bucket_by_lower_bound(
                    anomaly_score, rules.ANOMALY_BANDS
                ),
                "is_suspeita_fraude": fraud_score >= rules.SUSPECT_SCORE,
                "nivel_suspeita": bucket_by_lower_bound(
                    fraud_score, rules.SUSPICION_LEVELS
                ),
            }
        )
    )
