"""Full build: ingest topics into raw tables, then rebuild the curated and indicator tables.

Stages are idempotent and share state only through stored tables, so a failed run can simply be
restarted.
"""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feederlake.jobs.stages import Stage, StageResult, run_stages
from feederlake.plans.continuity import monthly_continuity
from feederlake.plans.events import curate_events
from feederlake.plans.health import compute_feeder_health
from feederlake.plans.losses import feeder_losses
from feederlake.plans.raw import summarize_batches
from feederlake.plans.readings import curate_readings
from feederlake.policy import DEFAULT_POLICY, Policy
from feederlake.schemas import EVENTS, READINGS, Feed
from feederlake.sources import lake as names
from feederlake.sources.lake import LAYERS, Lake
from feederlake.sources.tables import DerivedTable, get_processed_batches_table
from feederlake.sources.topics import Topic
from feederlake.streaming.ingest import RawLoader

LOAD_RETRIES = 2
BUILD_RETRIES = 1
STAGE_TIME_LIMIT_SECONDS = 12 * 3600

# Maps each indicator table to the function that computes it from curated events and readings.
INDICATORS: Mapping[str, Callable[[DataFrame, DataFrame, Policy], DataFrame]] = {
    names.CONTINUITY_TABLE: monthly_continuity,
    names.HEALTH_TABLE: lambda events, _readings, _policy: compute_feeder_health(
        events
    ),
    names.LOSSES_TABLE: feeder_losses,
}


class CurationStats(NamedTuple):
    """Counts of raw rows read, kept, and removed as duplicates."""

    read: int
    kept: int
    removed: int


class Curated(NamedTuple):
    """A snapshot of the curated tables and the raw batches they were built from."""

    events: DataFrame
    readings: DataFrame
    batches: DataFrame

    @classmethod
    def of(cls, lake: Lake) -> "Curated":
        """Read the current snapshot of the lake's curated tables."""
        events = lake.events.current()
        readings = lake.readings.current()
        batches = (
            get_processed_batches_table(events)
            .read()
            .union(get_processed_batches_table(readings).read())
        )
        return cls(events.read(), readings.read(), batches)


@dataclass(frozen=True)
class LayerBuild:
    """Builds the tables of a lake.

    Attributes:
        lake: The target lake.
        topics: Source topics for the bronze layer.
        substations: Substation lookup table used to enrich curated events.
        exports: External raw data, curated together with the lake's raw tables.
        policy: Business rule parameters, such as thresholds and tariffs.
        time_limit: Timeout for each stage attempt, in seconds.
    """

    lake: Lake
    topics: Mapping[Feed, Topic] | None = None
    substations: DataFrame | None = None
    exports: Mapping[Feed, DataFrame] = field(default_factory=dict)
    policy: Policy = DEFAULT_POLICY
    time_limit: float | None = STAGE_TIME_LIMIT_SECONDS

    def run(self, layers: Collection[str] = LAYERS) -> list[StageResult]:
        """Build the selected layers and return the run summary, or raise `RunFailed` with it."""
        self._check(layers)
        self.lake.ensure_layers()
        steps = [
            step for layer in LAYERS if layer in layers for step in self._steps(layer)
        ]
        return run_stages(self.lake.spark, steps)

    def raw(self, feed: Feed) -> DataFrame:
        """Return all raw rows currently available for a feed, including exports."""
        bronze_df = self.lake.raw(feed).read()
        return (
            bronze_df.unionByName(self.exports[feed])
            if feed in self.exports
            else bronze_df
        )

    def load(self, feed: Feed) -> None:
        """Drain a feed's topic into its raw table."""
        RawLoader(self.lake, feed, self.topics[feed]).drain(self.time_limit)

    def build_events(self) -> CurationStats | None:
        """Rebuild the curated events table."""
        raw_df = self.raw(EVENTS)
        curated_df = curate_events(raw_df, self.substations, self.policy)
        return _write_curated(
            self.lake.events, curated_df, summarize_batches(raw_df, EVENTS)
        )

    def build_readings(self) -> CurationStats | None:
        """Rebuild the curated readings table."""
        raw_df = self.raw(READINGS)
        return _write_curated(
            self.lake.readings,
            curate_readings(raw_df),
            summarize_batches(raw_df, READINGS),
        )

    def build_indicator(self, name: str) -> None:
        """Rebuild one of the tables in `INDICATORS`."""
        events, readings, batches = Curated.of(self.lake)
        self.lake.derived[name].replace(
            INDICATORS[name](events, readings, self.policy), batches
        )

    def _steps(self, layer: str) -> list[list[Stage]]:
        """Return a layer's stages in groups. Stages in the same group run concurrently."""
        retries = LOAD_RETRIES if layer == "bronze" else BUILD_RETRIES
        make_stage = partial(Stage, retries=retries, time_limit=self.time_limit)
        if layer == "bronze":
            return [
                [
                    make_stage(names.RAW_TABLES[feed], partial(self.load, feed))
                    for feed in self.topics
                ]
            ]
        if layer == "silver":
            return [
                [make_stage(names.CURATED_EVENTS_TABLE, self.build_events)],
                [make_stage(names.CURATED_READINGS_TABLE, self.build_readings)],
            ]
        continuity_stage, *other_stages = (
            make_stage(name, partial(self.build_indicator, name)) for name in INDICATORS
        )
        return [[continuity_stage], other_stages]

    def _check(self, layers: Collection[str]) -> None:
        if unknown := set(layers) - set(LAYERS):
            raise ValueError(f"Unknown layers {sorted(unknown)}; choose from {LAYERS}.")
        if "bronze" in layers and not self.topics:
            raise ValueError("The bronze layer needs topics to load.")
        if "silver" in layers and self.substations is None:
            raise ValueError("The silver layer needs the substation register.")


def _write_curated(
    table: DerivedTable, curated_df: DataFrame, batches: DataFrame
) -> CurationStats:
    """Overwrite a curated table and return the counts of rows read, kept and removed."""
    table.replace(curated_df, batches)
    snapshot = table.current()
    input_count = (
        get_processed_batches_table(snapshot).read().agg(F.sum("size")).first()[0] or 0
    )
    output_count = snapshot.read().count()
    return CurationStats(input_count, output_count, removed=input_count - output_count)
