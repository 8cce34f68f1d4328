"""Recovery drills that inject failures while processing real messages in an isolated lake."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from feederlake.jobs.merges import LayerRefresh
from feederlake.jobs.stages import RunFailed
from feederlake.schemas import Feed
from feederlake.sources.lake import LOSSES_TABLE, Lake
from feederlake.sources.topics import FileTopic, Topic
from feederlake.streaming.ingest import RawLoader


class _InterruptedLoad(RawLoader):
    """Loader that fails after writing a micro-batch but before committing its checkpoint."""

    interrupted = False

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        super().store(batch_df, batch_id)
        self.interrupted = True
        raise InterruptedError("The recovery drill stops the load here on purpose.")


class _InterruptedRefresh(LayerRefresh):
    """Refresh that merges every table except the last, where it fails."""

    def build_indicator(self, name: str) -> None:
        if name == LOSSES_TABLE:
            raise InterruptedError(
                "The recovery drill stops the refresh here on purpose."
            )
        super().build_indicator(name)


def simulate_refresh_recovery(refresh: LayerRefresh) -> None:
    """Fail a refresh between table writes, then rerun it on the partially updated lake."""
    try:
        _InterruptedRefresh.of(refresh).run(["silver", "gold"])
    except RunFailed as error:
        if [stage.name for stage in error.summary if stage.status != "succeeded"] != [
            LOSSES_TABLE
        ]:
            raise
    refresh.run(["silver", "gold"])


def simulate_load_recovery(lake: Lake, feed: Feed, topic: Topic) -> None:
    """Interrupt a micro-batch load, resume it from the checkpoint, then rerun with no new data."""
    batched_topic = _copy_as_two_batches(lake, topic)
    failing_loader = _InterruptedLoad(lake, feed, batched_topic)
    try:
        failing_loader.drain()
    except StreamingQueryException:
        if not failing_loader.interrupted:
            raise
    RawLoader(lake, feed, batched_topic).drain()
    RawLoader(lake, feed, batched_topic).drain()


def load_and_replay(lake: Lake, feed: Feed, topic: Topic) -> None:
    """Load a topic, then replay it from the beginning to simulate a lost checkpoint."""
    RawLoader(lake, feed, topic).drain()
    RawLoader(lake, feed, topic, progress_name=f"{feed.kind}_replay").drain()


def _copy_as_two_batches(lake: Lake, topic: Topic) -> FileTopic:
    """Copy the topic's backlog to a file topic that is read in two micro-batches."""
    path = (lake.root / "backlog").path
    num_partitions = max(2, lake.spark.sparkContext.defaultParallelism)
    topic.snapshot().repartitionByRange(
        num_partitions, "msg_partition", "msg_offset"
    ).write.parquet(path)
    num_files = len(FileTopic(lake.spark, path).snapshot().inputFiles())
    return FileTopic(lake.spark, path, files_per_batch=(num_files + 1) // 2)
