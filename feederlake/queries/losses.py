"""Revenue lost to fraud and outages."""

from pyspark.sql import DataFrame, SparkSession

from feederlake.grid import Grid
from feederlake.plans import balance
from feederlake.plans import losses as plans
from feederlake.plans.readings import scored_readings
from feederlake.reports import losses as reports
from feederlake.sources.lake import Lake


def feeder_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return each feeder's revenue loss from suspected fraud and energy not supplied."""
    grid = Grid(spark, folder)
    table = Lake(spark).losses
    table.replace(plans.feeder_losses(grid.timed_events, grid.readings))
    return table.read()


def fraud_losses_at_dated_tariffs(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly fraud losses per feeder using the tariff effective on each reading date."""
    grid = Grid(spark, folder)
    return plans.compute_fraud_losses_at_dated_tariffs(
        grid.readings, grid.table("tariffs")
    )


def unsupplied_energy_from_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate energy not supplied per feeder from both measured and flat-rate demand."""
    grid = Grid(spark, folder)
    return plans.compute_unsupplied_energy_from_demand(
        grid.timed_events, grid.kept_readings
    )


def feeder_energy_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each feeder's injected minus metered energy with its estimated loss."""
    grid = Grid(spark, folder)
    return balance.feeder_energy_balance(
        grid.table("feeder_head_energy"), scored_readings(grid.raw_readings)
    )


def losses_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate revenue lost to fraud and outages by region."""
    return reports.summarize_by_region(Grid(spark, folder).losses)


def losses_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return total network losses and the number of high-risk feeders."""
    return reports.summary(Grid(spark, folder).losses)


def top_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten feeders with the largest estimated loss."""
    return reports.top_losses(Grid(spark, folder).losses)


def losses_vs_health(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 15 high-risk feeders by loss, with health to guide repair or inspection."""
    grid = Grid(spark, folder).curated_once()
    return reports.compare_with_health(grid.losses, grid.health)
