"""Streaming queries that run each monitor until all pending messages are processed."""

from pyspark.sql import DataFrame, SparkSession

from feederlake.grid import Grid
from feederlake.schemas import ALARMS, EVENTS, READINGS
from feederlake.sources.lake import Lake
from feederlake.streaming.cells import CellMonitor
from feederlake.streaming.monitors import AlarmMatcher, OutageTracker, VoltageMonitor
from feederlake.streaming.running import run_until_drained
from feederlake.streaming.totals import EventTotals, LiveTotals, ReadingTotals


def _run_monitor_and_read(monitor: LiveTotals | CellMonitor) -> DataFrame:
    run_until_drained(monitor.writer())
    return monitor.read()


def stream_event_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return running totals of events, alarms and affected customers, plus the latest event."""
    return _run_monitor_and_read(
        EventTotals(Lake(spark), Grid(spark, folder).topic(EVENTS))
    )


def stream_reading_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return running totals of readings and meter-reported flags."""
    return _run_monitor_and_read(
        ReadingTotals(Lake(spark), Grid(spark, folder).topic(READINGS))
    )


def stream_outage_tracker(spark: SparkSession, folder: str) -> DataFrame:
    """Track each outage as closed, open or expired (no end event within six hours)."""
    return _run_monitor_and_read(
        OutageTracker(Lake(spark), Grid(spark, folder).topic(EVENTS))
    )


def stream_feeder_voltage(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate feeder voltage quality by 15-minute window, handling duplicate and late data."""
    return _run_monitor_and_read(
        VoltageMonitor(Lake(spark), Grid(spark, folder).topic(READINGS))
    )


def stream_alarm_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Match severe events to alarms within a time window, keeping unmatched rows on both sides."""
    grid = Grid(spark, folder)
    return _run_monitor_and_read(
        AlarmMatcher(Lake(spark), grid.topic(EVENTS), grid.topic(ALARMS))
    )
