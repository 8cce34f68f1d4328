"""Incremental build: merge new raw batches into existing tables.

Every derived table is stored with the list of raw batches it has processed. A refresh merges only
the missing batches, so the result is correct regardless of batch timestamps or which tables a
previous run updated.
"""

from dataclasses import fields
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, xxhash64

from feederlake.jobs.layers import INDICATORS, Curated, CurationStats, LayerBuild
from feederlake.operators.joins import anti_join
from feederlake.operators.lookups import KeySet
from feederlake.plans.raw import summarize_batches, filter_by_batches
from feederlake.plans.readings import PEER_KEY
from feederlake.plans.revisions import (
    build_event_upserts,
    build_reading_upserts,
    find_affected_feeders,
)
from feederlake.schemas import EVENTS, READINGS, Feed
from feederlake.session import materialize
from feederlake.sources.tables import DerivedTable, get_processed_batches_table

_FEEDER_KEY = ["alimentador_id"]


class LayerRefresh(LayerBuild):
    """Produces the same tables as `LayerBuild`, recomputing only the affected rows.

    Missing tables are built in full, and up-to-date tables are skipped. Changing the policy or the
    substation lookup table requires a full build.
    """

    @classmethod
    def of(cls, build: LayerBuild) -> Self:
        """Create a refresh with the same target, inputs and settings as `build`."""
        return cls(*(getattr(build, field.name) for field in fields(build)))

    def build_events(self) -> CurationStats | None:
        """Upsert events from new batches, plus the start events whose duration they change."""
        table = self.lake.events
        if not table.exists():
            return super().build_events()
        if increment := self._news(table, EVENTS):
            incoming_df, batches = increment
            upserts_df = build_event_upserts(
                table.read(), incoming_df, self.substations, self.policy
            )
            table.merge(upserts_df, [EVENTS.id_field], batches=batches)
        return None

    def build_readings(self) -> CurationStats | None:
        """Replace the peer groups affected by new batches."""
        table = self.lake.readings
        if not table.exists():
            return super().build_readings()
        if increment := self._news(table, READINGS):
            incoming_df, batches = increment
            affected_groups, upserts_df = build_reading_upserts(
                table.read(), incoming_df
            )
            table.merge(upserts_df, PEER_KEY, affected_groups, batches)
        return None

    def build_indicator(self, name: str) -> None:
        """Recompute the feeders affected by batches that are curated but not yet in this table.

        All existing rows for those feeders are replaced, which covers updates, inserts and deletes.
        """
        table = self.lake.derived[name]
        if not table.exists():
            super().build_indicator(name)
            return
        events, readings, batches = Curated.of(self.lake)
        if (
            feeders := self._touched_feeders(_get_missing_batches(table, batches))
        ) is not None:
            events, readings = map(
                KeySet(feeders, _FEEDER_KEY).having, (events, readings)
            )
            table.merge(
                INDICATORS[name](events, readings, self.policy),
                _FEEDER_KEY,
                feeders,
                batches,
            )

    def _touched_feeders(self, batches: DataFrame) -> DataFrame | None:
        """Return the feeders that `batches` may affect, or None if there are no batches.

        Results are cached because tables are usually missing the same batches.
        """
        cache_key = batches.agg(bit_xor(xxhash64(*batches.columns))).first()[0]
        if cache_key not in self._feeders_by_batches:
            events = self.raw(EVENTS)
            readings = self.raw(READINGS)
            new_events = filter_by_batches(events, EVENTS, batches)
            new_readings = filter_by_batches(readings, READINGS, batches)
            feeders = find_affected_feeders(events, new_events, readings, new_readings)
            self._feeders_by_batches[cache_key] = feeders
        return self._feeders_by_batches[cache_key]

    @cached_property
    def _feeders_by_batches(self) -> dict[int | None, DataFrame | None]:
        return {None: None}

    def _news(
        self, table: DerivedTable, feed: Feed
    ) -> tuple[DataFrame, DataFrame] | None:
        """Return a curated table's unprocessed raw rows and a summary of all raw batches.

        Return None if the table is up to date.
        """
        raw_df = self.raw(feed)
        batches = materialize(summarize_batches(raw_df, feed))
        missing_batches = _get_missing_batches(table, batches)
        if missing_batches.isEmpty():
            return None
        return materialize(filter_by_batches(raw_df, feed, missing_batches)), batches


def _get_missing_batches(table: DerivedTable, batches: DataFrame) -> DataFrame:
    """Return the batches that a table has not processed.

    This includes batches processed while partially written, because their size has since changed.
    """
    return anti_join(
        batches, get_processed_batches_table(table.current()).read(), batches.columns
    )
