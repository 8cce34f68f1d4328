"""Queries for curated events and outages."""

from pyspark.sql import DataFrame, SparkSession

from feederlake.grid import Grid
from feederlake.jobs.layers import LayerBuild
from feederlake.plans import events as plans
from feederlake.plans import incidents
from feederlake.reports import curated as reports
from feederlake.schemas import EVENTS
from feederlake.sources.lake import Lake


def curate_events(spark: SparkSession, folder: str) -> DataFrame:
    """Write deduplicated events enriched with substation, duration, regulatory class and criticality."""
    grid, lake = Grid(spark, folder), Lake(spark)
    exports = {EVENTS: grid.raw_events}
    LayerBuild(
        lake, substations=grid.table("substations"), exports=exports
    ).build_events()
    return lake.events.read()


def pair_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Match each outage start to its end event to compute the actual duration."""
    return plans.pair_outage_events(Grid(spark, folder).kept_events)


def outage_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster outages into incidents, linking them transitively by proximity in space and time."""
    grid = Grid(spark, folder)
    return incidents.cluster_outage_incidents(grid.kept_events, grid.table("equipment"))


def criticality_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean event criticality and total affected customers for each region."""
    return reports.criticality_by_region(Grid(spark, folder).events)


def event_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 region, class and criticality band combinations by affected customers."""
    return reports.event_matrix(Grid(spark, folder).events)


def top_outage_feeders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five feeders whose outages affected the most customers."""
    return reports.top_outage_feeders(Grid(spark, folder).events)
