"""Full layer builds and failure recovery simulations, each with its control totals.

If `target` is omitted, a new lake is created in the shared folder. Every run writes its summary
to standard error.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from feederlake.grid import Grid
from feederlake.jobs import drills
from feederlake.jobs.layers import LayerBuild
from feederlake.reports import controls, overview
from feederlake.schemas import EVENTS, READINGS
from feederlake.sources.lake import DEFAULT_SCHEMAS, Lake


def run_all_layers(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Build the raw tables, curated tables and three indicator tables from both topics."""
    grid = Grid(spark, folder)
    lake = Lake(spark, target)
    LayerBuild(lake, grid.topics, grid.table("substations")).run()
    return controls.table_totals(lake)


def run_bronze_layer(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Ingest both topics into their raw tables and return row counts per partition."""
    lake = Lake(spark, target)
    LayerBuild(lake, Grid(spark, folder).topics).run(["bronze"])
    return controls.raw_partition_counts(lake)


def _create_build_from_raw_tables(grid: Grid, lake: Lake) -> LayerBuild:
    return LayerBuild(
        lake, substations=grid.table("substations"), exports=grid.raw_tables
    )


def run_silver_layer(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Rebuild both curated tables and reconcile them with raw row counts by partition."""
    build = _create_build_from_raw_tables(Grid(spark, folder), Lake(spark, target))
    build.run(["silver"])
    return controls.curated_partition_totals(
        build.lake, {feed: build.raw(feed) for feed in build.exports}
    )


def run_gold_layer(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the curated tables once, rebuild the indicator tables and return totals by region."""
    build = _create_build_from_raw_tables(Grid(spark, folder), Lake(spark, target))
    build.run(["silver", "gold"])
    return controls.indicator_region_totals(build.lake)


def publish_named_tables(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    schemas: Mapping[str, str] = DEFAULT_SCHEMAS,
    file_format: str = "parquet",
) -> DataFrame:
    """Publish the five derived tables to Spark's catalog and query it for substation summaries."""
    lake = Lake(spark, target, file_format, schemas)
    _create_build_from_raw_tables(Grid(spark, folder), lake).run(["silver", "gold"])
    return overview.substation_overview(
        *(spark.table(table.name) for table in lake.derived.values())
    )


def resume_ingest_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupt and resume ingestion of readings to show each message is stored exactly once."""
    lake = Lake(spark)
    drills.simulate_load_recovery(lake, READINGS, Grid(spark, folder).topic(READINGS))
    payload_columns = ["leitura_id", "medidor_id", "kwh_ativo"]
    return controls.count_copies_per_offset(lake.raw(READINGS).read(), payload_columns)


def replay_after_lost_checkpoint(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the event topic twice to show that a replay leaves the curated events unchanged."""
    grid, lake = Grid(spark, folder), Lake(spark)
    drills.load_and_replay(lake, EVENTS, grid.topic(EVENTS))
    LayerBuild(lake, substations=grid.table("substations")).build_events()
    return controls.with_raw_row_counts(
        lake.events.read(), lake.raw(EVENTS).read(), EVENTS
    ).select(
        "evento_id",
        "raw_copies",
        "_kafka_partition",
        "_kafka_offset",
        "status",
        "duracao_interrupcao_min",
        "classe_aneel",
        "score_criticidade",
    )
