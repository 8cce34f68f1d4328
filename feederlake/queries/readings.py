"""Queries on curated readings: consumption, power quality, fraud and meter health."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feederlake.grid import Grid
from feederlake.jobs.layers import LayerBuild
from feederlake.plans import balance, demand, fraud, metering
from feederlake.plans import readings as plans
from feederlake.reports import curated as reports
from feederlake.schemas import READINGS
from feederlake.sources.lake import Lake


def curate_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Write deduplicated readings with consumption, power quality, anomaly and fraud scores."""
    lake = Lake(spark)
    LayerBuild(
        lake, exports={READINGS: Grid(spark, folder).raw_readings}
    ).build_readings()
    return lake.readings.read()


def consumption_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Compute energy and time deltas between each meter's readings and flag register resets."""
    return plans.differenced_readings(Grid(spark, folder).raw_readings).select(
        "leitura_id",
        "medidor_id",
        "ts_leitura",
        "kwh_ativo",
        "kwh_ativo_anterior",
        "intervalo_real_min",
        "delta_kwh",
        "is_delta_negativo",
        "delta_kwh_ajustado",
    )


def peer_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each reading's anomaly score and peer baseline (same feeder and meter type)."""
    grid = Grid(spark, folder)
    return plans.with_scores(grid.differenced_readings).select(
        "leitura_id",
        *plans.PEER_KEY,
        "delta_kwh_ajustado",
        col("peer_mean").alias("media_kwh_alim"),
        col("peer_stddev").alias("stddev_kwh_alim"),
        col("z_score").alias("z_score_consumo"),
        "score_anomalia",
        "faixa_anomalia",
    )


def clipped_peer_baselines(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each peer group's baseline consumption, removing outliers by sigma clipping."""
    grid = Grid(spark, folder)
    return fraud.compute_clipped_peer_baselines(grid.differenced_readings)


def interval_aware_fraud_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute fraud scores, avoiding false positives from meters that report interval energy."""
    raw_readings = Grid(spark, folder).raw_readings
    return fraud.compute_interval_aware_scores(plans.differenced_readings(raw_readings))


def suspect_meters(spark: SparkSession, folder: str) -> DataFrame:
    """Return the meters to inspect for suspected fraud, with supporting metrics."""
    grid = Grid(spark, folder)
    return fraud.find_suspect_meters(grid.readings)


def lasting_consumption_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Detect when each meter's consumption fell below its own baseline and flag sustained drops."""
    grid = Grid(spark, folder)
    return balance.detect_sustained_consumption_drops(
        grid.table("meter_history"), grid.table("meters")
    )


def reading_signal_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the rates of negative consumption deltas and suspected fraud."""
    return reports.signal_rates(Grid(spark, folder).readings)


def top_fraud_feeders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five feeders with the most suspected fraud readings."""
    return reports.top_fraud_feeders(Grid(spark, folder).readings)


def meter_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each meter type's readings by voltage class and by power-factor class."""
    return reports.meter_class_counts(Grid(spark, folder).rated_readings)


def load_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean consumption and demand by meter type and period of the day."""
    return reports.load_profile(Grid(spark, folder).differenced_readings)


def voltage_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Count critical and precarious voltage readings by region."""
    return reports.voltage_by_region(Grid(spark, folder).rated_readings)


def approx_voltage_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each feeder's p1, p50 and p99 voltage as a fraction of nominal."""
    return reports.approx_voltage_percentiles(Grid(spark, folder).rated_readings)


def voltage_flag_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count mismatches between each meter's voltage flag and its measured voltage."""
    return metering.audit_voltage_flags(Grid(spark, folder).rated_readings)


def voltage_conformity(spark: SparkSession, folder: str) -> DataFrame:
    """Check each meter's rates of precarious and critical voltage readings against the limits."""
    return metering.compute_voltage_conformity(Grid(spark, folder).rated_readings)


def feeder_peak_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each feeder's daily peak metered demand, peak time and load factor."""
    return demand.compute_daily_peaks(Grid(spark, folder).kept_readings)


def meter_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Report gaps in each meter's 15-minute time series, including meters with no readings."""
    grid = Grid(spark, folder)
    return metering.compute_meter_completeness(grid.kept_readings, grid.table("meters"))


def meter_outage_confirmation(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each meter-reported interruption matches a recorded outage."""
    grid = Grid(spark, folder)
    return metering.match_readings_to_outages(grid.kept_readings, grid.timed_events)
