"""Helpers to start, await and stop streaming queries."""

import math
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

TRIGGER_SECONDS = 30
_POLL_SECONDS = 0.1


def run_until_drained(
    writer: DataStreamWriter, time_limit: float | None = None
) -> None:
    """Process all available data, then stop. The next run resumes from the checkpoint."""
    query = writer.trigger(availableNow=True).start()
    try:
        if query.awaitTermination(time_limit) is False:
            raise TimeoutError(f"The backlog was not drained within {time_limit} s")
    finally:
        query.stop()


@contextmanager
def running(
    writer: DataStreamWriter, every_seconds: int = TRIGGER_SECONDS
) -> Iterator[StreamingQuery]:
    """Run a query with a processing-time trigger until the context exits."""
    query = writer.trigger(processingTime=f"{every_seconds} seconds").start()
    try:
        yield query
    finally:
        query.stop()


def await_queries(queries: Sequence[StreamingQuery], seconds: float = math.inf) -> None:
    """Block until any query terminates, raising its exception if it failed.

    After `seconds`, return as soon as every query has completed a trigger and is idle.
    """
    deadline = time.monotonic() + seconds
    while all(query.isActive for query in queries):
        if time.monotonic() >= deadline and all(map(_is_between_triggers, queries)):
            return
        time.sleep(_POLL_SECONDS)
    for query in queries:
        if error := query.exception():
            raise error


def _is_between_triggers(query: StreamingQuery) -> bool:
    return query.lastProgress is not None and not query.status["isTriggerActive"]
