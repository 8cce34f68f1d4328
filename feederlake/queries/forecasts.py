"""Risk and duration predictions, returned with the actual outcomes for model evaluation."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from feederlake.grid import Grid
from feederlake.models import feeder_faults, meter_fraud, outage_duration
from feederlake.plans.events import timed_events
from feederlake.plans.readings import differenced_readings

# Default train/test cutoff for each model.
FAULT_CUTOFF = datetime(2026, 2, 15, tzinfo=UTC)
FIRST_TEST_INSPECTION = date(2026, 3, 20)
FIRST_TEST_OUTAGE = datetime(2026, 2, 1, tzinfo=UTC)


def predict_feeder_faults(
    spark: SparkSession, folder: str, cutoff: datetime = FAULT_CUTOFF
) -> DataFrame:
    """Predict each feeder's risk of an equipment fault in the two weeks after the cutoff."""
    grid = Grid(spark, folder)
    reference_tables = map(grid.table, ("feeders", "equipment", "substations"))
    predictions = feeder_faults.predict_fault_risk(
        grid.raw_events, *reference_tables, cutoff
    )
    return feeder_faults.with_outcome(predictions, grid.kept_events, cutoff)


def detect_meter_fraud(
    spark: SparkSession, folder: str, test_from: date = FIRST_TEST_INSPECTION
) -> DataFrame:
    """Predict each meter's tampering risk with a model trained on field inspections."""
    grid = Grid(spark, folder)
    meters = grid.table("meters")
    inspections = grid.table("meter_inspections")
    readings = differenced_readings(grid.raw_readings)
    return meter_fraud.predict_fraud_risk(readings, meters, inspections, test_from)


def predict_outage_duration(
    spark: SparkSession, folder: str, test_from: datetime = FIRST_TEST_OUTAGE
) -> DataFrame:
    """Predict each outage's duration, a better fallback than the estimate if no end event arrives."""
    grid = Grid(spark, folder)
    events = timed_events(grid.raw_events)
    return outage_duration.predict_durations(events, grid.table("feeders"), test_from)
