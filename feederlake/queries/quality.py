"""Data quality queries on the raw tables, before deduplication."""

from pyspark.sql import DataFrame, SparkSession

from feederlake.grid import Grid
from feederlake.operators.profiles import (
    duplicate_rate,
    count_nulls,
    union_with_label,
    value_counts,
)
from feederlake.reports import raw as reports
from feederlake.schemas import EVENTS, READINGS


def event_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls in the critical fields of raw events."""
    return count_nulls(Grid(spark, folder).raw_events, reports.CRITICAL_EVENT_FIELDS)


def event_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count raw events and their distinct substations and feeders."""
    return reports.event_coverage(Grid(spark, folder).raw_events)


def reading_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize meter-reported quality flags, mean energy and mean voltage."""
    return reports.reading_quality(Grid(spark, folder).raw_readings)


def duplicate_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and percentage of raw events and readings removed by deduplication."""
    grid = Grid(spark, folder)
    rates = {
        "grid_events": duplicate_rate(grid.raw_events, EVENTS.id_field),
        "meter_readings": duplicate_rate(grid.raw_readings, READINGS.id_field),
    }
    return union_with_label("table_name", rates)


def raw_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count raw rows by type, severity and region to reveal misspelled and unknown labels."""
    grid = Grid(spark, folder)
    counts = {
        "grid_events": value_counts(
            grid.raw_events, ["tipo_evento", "severidade", "regional"]
        ),
        "meter_readings": value_counts(grid.raw_readings, ["tipo_medidor", "regional"]),
    }
    return union_with_label("table_name", counts)


def flagged_voltage_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Count raw readings with a meter-reported critical voltage flag, by region."""
    return reports.flagged_voltage_by_region(Grid(spark, folder).raw_readings)


def latest_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most recently ingested raw readings."""
    return reports.latest_readings(Grid(spark, folder).raw_readings)


def flagged_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return all raw readings flagged by the meter as possible fraud, newest first."""
    return reports.flagged_readings(Grid(spark, folder).raw_readings)


def approx_customer_base(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of metered customers per feeder, substation, region and network."""
    return reports.approx_customer_base(Grid(spark, folder).raw_readings)
