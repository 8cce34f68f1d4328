"""Live tables that stay correct with duplicate and out-of-order messages.

Deduplication keeps the first message per ID by broker timestamp and position, not arrival order.
Spark's streaming deduplication keeps whichever arrives first, and its windows and outer joins delay
the latest rows until the watermark passes them. Monitors therefore work on *cells*, each covering
one subject (such as a feeder) in one time period:

1. A streaming aggregation tracks each ID's earliest position, without keeping payloads in state.
2. Each micro-batch appends its earliest messages to a ledger and invalidates those they supersede.
3. Affected cells are recomputed from the ledger and appended as a new revision.

Batches are idempotent, and their cost scales with the affected cells, not the history or grid size.
"""

import time
from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    desc,
    inline,
    isnull,
    lit,
    pmod,
    rank,
    struct,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from feederlake.functions.basics import build_struct
from feederlake.functions.times import time_bucket_index
from feederlake.operators.dedup import first_per_key
from feederlake.schemas import BROKER_ORDER
from feederlake.sources.lake import Lake
from feederlake.sources.tables import FileTable

CELL_KEY_COLUMNS = ("subject", "period")
_ENTRIES_PER_FILE = 2_000_000


class CellMonitor(ABC):
    """Incrementally maintains result tables over the first message per ID in a stream.

    Attributes:
        name: The name of the monitor's output directory and checkpoint.
        identity: The deduplication key columns.
        depends_on: Offsets of the periods a result depends on, relative to its own period.
    """

    name: str
    identity: tuple[str, ...]
    depends_on: tuple[int, ...] = (0,)

    def __init__(
        self,
        lake: Lake,
        messages_df: DataFrame,
        subject: Column,
        at: str,
        period_seconds: int,
    ):
        """Monitor a stream with the `BROKER_ORDER` columns; `subject` and `at` must be non-null."""
        self._lake = lake
        self._messages = messages_df.withColumns(
            {
                "subject": subject,
                "period": time_bucket_index(col(at), period_seconds),
                "position": struct(*BROKER_ORDER),
            }
        )
        fields = {**dict(self._messages.dtypes), "counts": "boolean"}
        self._ledger = FileTable(lake.live(self.name) / "ledger", fields, ["period"])

    @abstractmethod
    def results(self, deduped_df: DataFrame) -> Mapping[str, DataFrame]:
        """Compute the result tables, keyed by name. Each must include `CELL_KEY_COLUMNS`."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the monitor's current results."""

    def writer(self) -> DataStreamWriter:
        """Build the stream writer to pass to `running` or `run_until_drained`."""
        first_positions_df = self._messages.groupBy(*self.identity).agg(
            F.min("position").alias("position"),
            collect_set(struct(*CELL_KEY_COLUMNS)).alias("cells"),
        )
        return (
            self._messages.unionByName(first_positions_df, allowMissingColumns=True)
            .writeStream.outputMode("update")
            .option("checkpointLocation", self._lake.progress(self.name).path)
            .foreachBatch(self._apply)
        )

    def stored(self, result_name: str) -> DataFrame:
        """Read the latest revision of each cell from a result table."""
        empty_df = self.results(self._ledger.read(partitions=[]))[result_name]
        revision_rank = rank().over(
            Window.partitionBy(*CELL_KEY_COLUMNS).orderBy(desc("revision"))
        )
        revisions_df = (
            self._revisions(result_name, empty_df)
            .read()
            .withColumn("age", revision_rank)
        )
        return revisions_df.filter("age = 1 AND present").select(
            *empty_df.drop(*CELL_KEY_COLUMNS).columns
        )

    def _revisions(self, result_name: str, result_df: DataFrame) -> FileTable:
        fields = {
            **dict(result_df.dtypes),
            "present": "boolean",
            "revision": "array<bigint>",
        }
        return FileTable(self._lake.live(self.name) / result_name, fields, ["period"])

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            first_positions_df = batch_df.select(
                *self.identity, "position", inline("cells")
            )
            if period_counts := dict(
                first_positions_df.groupBy("period").count().collect()
            ):
                self._enter(
                    first_positions_df,
                    batch_df.filter(isnull("cells")),
                    max(period_counts.values()),
                )
                self._revise(
                    first_positions_df.select(*CELL_KEY_COLUMNS),
                    list(period_counts),
                    [batch_id, time.time_ns()],
                )
        finally:
            batch_df.unpersist()

    def _enter(
        self,
        first_positions_df: DataFrame,
        messages_df: DataFrame,
        max_period_entries: int,
    ) -> None:
        """Append each ID's first position to the ledger per cell, with any matching message."""
        flagged_df = messages_df.withColumn("counts", lit(True))
        salt = pmod(
            xxhash64(*self.identity), lit(max_period_entries // _ENTRIES_PER_FILE + 1)
        )
        self._ledger.append(
            first_positions_df.join(flagged_df, first_positions_df.columns, "left"),
            salt,
        )

    def _revise(
        self, changed_cells_df: DataFrame, periods: list[int], revision: list[int]
    ) -> None:
        """Recompute cells that depend on the changed cells. Empty cells get only a tombstone."""
        dependent_offsets = [-offset for offset in self.depends_on]
        stale_cells_df = _shift_cells(changed_cells_df, dependent_offsets)
        input_offsets = {
            base + offset for base in dependent_offsets for offset in self.depends_on
        }
        ledger_df = self._ledger.read(
            {period + offset for period in periods for offset in input_offsets}
        )
        input_df = ledger_df.join(
            _shift_cells(changed_cells_df, input_offsets),
            list(CELL_KEY_COLUMNS),
            "left_semi",
        )
        deduped_df = first_per_key(
            input_df, self.identity, ["position", desc("counts")]
        )
        for result_name, result_df in self.results(deduped_df.filter("counts")).items():
            updated_df = result_df.join(
                stale_cells_df, list(CELL_KEY_COLUMNS), "left_semi"
            ).withColumn("present", lit(True))
            revision_df = updated_df.unionByName(
                stale_cells_df, allowMissingColumns=True
            ).hint("rebalance", "period")
            self._revisions(result_name, result_df).write(
                revision_df.withColumn("revision", lit(revision))
            )


def _shift_cells(cells_df: DataFrame, offsets: Iterable[int]) -> DataFrame:
    shifted_keys = (
        build_struct(subject=col("subject"), period=col("period") + offset)
        for offset in offsets
    )
    return cells_df.select(inline(array(*shifted_keys))).distinct()
