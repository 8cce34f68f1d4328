"""Queries for supply continuity indicators and compliance with regulatory limits."""

from pyspark.sql import DataFrame, SparkSession

from feederlake.grid import Grid
from feederlake.plans import continuity as plans
from feederlake.reports import continuity as reports
from feederlake.sources.lake import Lake


def monthly_continuity(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return each feeder's monthly outage hours (DEC) and outages (FEC) per customer."""
    grid = Grid(spark, folder)
    table = Lake(spark).continuity
    table.replace(plans.monthly_continuity(grid.events, grid.kept_readings))
    return table.read()


def continuity_on_served_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Compare monthly DEC and FEC, based on each feeder's served customers, with yearly limits."""
    grid = Grid(spark, folder)
    feeders = grid.table("feeders")
    limits = grid.table("continuity_limits")
    return plans.continuity_on_served_customers(grid.timed_events, feeders, limits)


def trace_continuity_figures(spark: SparkSession, folder: str) -> DataFrame:
    """Trace the lineage of monthly DEC and FEC values to their outages and broker messages."""
    grid = Grid(spark, folder)
    return plans.trace_continuity(grid.raw_events, grid.kept_readings)


def major_event_days(spark: SparkSession, folder: str) -> DataFrame:
    """Compute network-wide daily outage minutes per customer and flag major event days."""
    grid = Grid(spark, folder)
    return plans.flag_major_event_days(grid.timed_events, grid.table("feeders"))


def continuity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the network-wide mean DEC and FEC and violation counts."""
    return reports.summary(Grid(spark, folder).continuity)


def violations_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Count limit violations by area type: urban, suburban and rural."""
    return reports.violations_by_area(Grid(spark, folder).continuity)


def continuity_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean DEC, FEC and percentage of the DEC limit for each region."""
    return reports.summarize_by_region(Grid(spark, folder).continuity)


def compliance_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize compliance by region, area type and traffic-light status."""
    return reports.compliance_matrix(Grid(spark, folder).continuity)


def dec_by_substation(spark: SparkSession, folder: str) -> DataFrame:
    """Sum outage hours per customer (DEC) by substation."""
    return reports.dec_by_substation(Grid(spark, folder).continuity)


def worst_dec(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten feeder-months with the most outage hours per customer."""
    return reports.worst_dec(Grid(spark, folder).continuity)


def dec_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return all feeder-months that exceed their DEC limit, worst first."""
    return reports.dec_violations(Grid(spark, folder).continuity)
