"""Network-wide queries: asset registry topology and cross-table summaries."""

from pyspark.sql import DataFrame, SparkSession

from feederlake.grid import Grid
from feederlake.plans import topology
from feederlake.reports import curated, overview


def topology_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count feeders, devices and customers served at each level of the network hierarchy."""
    registry_dfs = map(
        Grid(spark, folder).table, ("substations", "feeders", "equipment")
    )
    return topology.summarize_topology(*registry_dfs)


def topology_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Find events and readings whose reported location does not match the asset registry."""
    grid = Grid(spark, folder)
    registry_dfs = map(grid.table, ("substations", "feeders", "equipment", "meters"))
    return topology.find_topology_mismatches(
        grid.kept_events, grid.kept_readings, *registry_dfs
    )


def curated_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count curated events, regulated outages and readings by each classification column."""
    grid = Grid(spark, folder)
    return curated.class_counts(grid.events, grid.readings)


def region_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count continuity statuses, health classes and loss-risk levels by region."""
    grid = Grid(spark, folder).curated_once()
    return overview.region_status_counts(grid.continuity, grid.health, grid.losses)


def feeder_leaderboards(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the top 5 feeders by customers, failures, shortest MTBF, fraud and unsupplied energy."""
    grid = Grid(spark, folder).curated_once()
    return overview.leaderboards(grid.events, grid.readings)
