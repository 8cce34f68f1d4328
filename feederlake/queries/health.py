"""Queries for feeder and equipment health."""

from pyspark.sql import DataFrame, SparkSession

from feederlake.grid import Grid
from feederlake.plans import health as plans
from feederlake.reports import health as reports
from feederlake.sources.lake import Lake


def feeder_health(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return each feeder's health index (0 to 100), maintenance action and deadline."""
    table = Lake(spark).health
    table.replace(plans.compute_feeder_health(Grid(spark, folder).events))
    return table.read()


def feeder_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each feeder's failure count, customer impact, MTTR and MTBF."""
    return plans.compute_feeder_reliability(Grid(spark, folder).events)


def rolling_feeder_health(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each feeder's weekly health over a trailing 28-day window."""
    return plans.compute_rolling_health(Grid(spark, folder).timed_events)


def equipment_failure_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute failure rates by equipment type, manufacturer and decade of manufacture."""
    grid = Grid(spark, folder)
    return plans.compute_equipment_failure_rates(
        grid.kept_events, grid.table("equipment")
    )


def health_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize feeder health, MTTR and MTBF by region."""
    return reports.by_region(Grid(spark, folder).health)


def health_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize feeder health by substation age."""
    return reports.summarize_by_age(Grid(spark, folder).health)


def health_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize feeder health by region and health class."""
    return reports.summarize_by_region_and_class(Grid(spark, folder).health)


def critical_feeders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten feeders most in need of urgent equipment replacement."""
    return reports.critical_feeders(Grid(spark, folder).health)
