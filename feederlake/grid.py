"""Access to a network's tables, read from storage or computed from the upstream layer."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from feederlake.plans import events as event_plans
from feederlake.plans import readings as reading_plans
from feederlake.plans.continuity import monthly_continuity
from feederlake.plans.health import compute_feeder_health
from feederlake.plans.losses import feeder_losses
from feederlake.policy import DEFAULT_POLICY, Policy
from feederlake.schemas import EVENTS, INPUT_TABLES, READINGS, Feed, to_ddl
from feederlake.session import materialize
from feederlake.sources.files import Location
from feederlake.sources.lake import Lake
from feederlake.sources.tables import DerivedTable
from feederlake.sources.topics import FileTopic

_EXPORTS = {EVENTS: "grid_events", READINGS: "meter_readings"}


class Grid:
    """A data directory containing input tables as `<name>.parquet` and any stored layers.

    Tables that the jobs have written are read from storage. The rest are computed lazily from the
    inputs, so the same report runs on a maintained lake or on a raw export alone. Each table is
    resolved once, so all queries on one `Grid` see the same version of it.

    Intermediate curation steps are exposed as attributes, so queries on a raw export can skip the
    shuffles of later steps. On a lake they all resolve to the curated table. Raw data is always
    the union of the export and the bronze layer.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        policy: Policy = DEFAULT_POLICY,
        lake: Lake | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.policy = policy
        self.lake = lake or Lake(spark, folder)

    def table(self, name: str) -> DataFrame:
        """Read one of `schemas.INPUT_TABLES`."""
        return self.spark.read.schema(to_ddl(INPUT_TABLES[name])).parquet(
            self._input(name).path
        )

    def topic(self, feed: Feed, files_per_batch: int | None = None) -> FileTopic:
        """Return the file topic for a feed's pending messages, such as `event_messages.parquet`."""
        return FileTopic(
            self.spark, self._input(f"{feed.kind}_messages").path, files_per_batch
        )

    def _input(self, name: str) -> Location:
        return Location(self.spark, self.folder) / f"{name}.parquet"

    @property
    def topics(self) -> dict[Feed, FileTopic]:
        """The event and reading topics."""
        return {feed: self.topic(feed) for feed in (EVENTS, READINGS)}

    @property
    def raw_tables(self) -> dict[Feed, DataFrame]:
        """The raw events and readings."""
        return {feed: self.raw(feed) for feed in (EVENTS, READINGS)}

    @cached_property
    def exports(self) -> dict[Feed, DataFrame]:
        """The raw exports present in the data directory, keyed by feed."""
        return {
            feed: self.table(name)
            for feed, name in _EXPORTS.items()
            if self._input(name).exists()
        }

    def raw(self, feed: Feed) -> DataFrame:
        """Return all exported and ingested rows for a feed, including duplicates."""
        bronze = self.lake.raw(feed)
        if feed in _EXPORTS and not bronze.exists():
            return self.table(_EXPORTS[feed])
        return (
            bronze.read().union(self.exports[feed])
            if feed in self.exports
            else bronze.read()
        )

    @cached_property
    def raw_events(self) -> DataFrame:
        """The raw events."""
        return self.raw(EVENTS)

    @cached_property
    def raw_readings(self) -> DataFrame:
        """The raw readings."""
        return self.raw(READINGS)

    def curated_once(self) -> "Grid":
        """Prepare and return this grid for a report that computes several indicators.

        A raw export is curated once and materialized in the shared directory, instead of being
        recomputed for each indicator.
        """
        if not self.lake.events.exists():
            self.events = self.timed_events = materialize(
                self.events.select(*event_plans.INDICATOR_FIELDS)
            )
        self.kept_readings = self.readings
        return self

    @cached_property
    def kept_events(self) -> DataFrame:
        """Deduplicated events with parsed timestamps."""
        return _read_or_compute(
            self.lake.events, lambda: event_plans.kept_events(self.raw_events)
        )

    @cached_property
    def timed_events(self) -> DataFrame:
        """Deduplicated events with durations."""
        return _read_or_compute(
            self.lake.events,
            lambda: event_plans.with_durations(self.kept_events, self.policy),
        )

    @cached_property
    def events(self) -> DataFrame:
        """The curated events."""
        return _read_or_compute(
            self.lake.events,
            lambda: event_plans.classify_events(
                self.timed_events, self.table("substations"), self.policy
            ),
        )

    @cached_property
    def kept_readings(self) -> DataFrame:
        """Deduplicated readings with parsed timestamps."""
        return self._readings(reading_plans.kept_readings)

    @cached_property
    def rated_readings(self) -> DataFrame:
        """Deduplicated readings with supply quality columns."""
        return _read_or_compute(
            self.lake.readings,
            lambda: reading_plans.with_supply_quality(self.kept_readings),
        )

    @cached_property
    def differenced_readings(self) -> DataFrame:
        """Deduplicated readings with consumption deltas."""
        return self._readings(reading_plans.differenced_readings)

    @cached_property
    def readings(self) -> DataFrame:
        """The curated readings, limited to the analysis columns when computed from a raw export."""
        return self._readings(reading_plans.scored_readings)

    def _readings(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        return _read_or_compute(
            self.lake.readings, lambda: transform(self.raw_readings)
        )

    @cached_property
    def continuity(self) -> DataFrame:
        """DEC and FEC by feeder and month."""
        return _read_or_compute(
            self.lake.continuity,
            lambda: monthly_continuity(self.events, self.kept_readings, self.policy),
        )

    @cached_property
    def health(self) -> DataFrame:
        """The health index by feeder."""
        return _read_or_compute(
            self.lake.health, lambda: compute_feeder_health(self.events)
        )

    @cached_property
    def losses(self) -> DataFrame:
        """Lost revenue by feeder."""
        return _read_or_compute(
            self.lake.losses,
            lambda: feeder_losses(self.timed_events, self.readings, self.policy),
        )


def _read_or_compute(
    table: DerivedTable, compute: Callable[[], DataFrame]
) -> DataFrame:
    return table.read() if table.exists() else compute()
