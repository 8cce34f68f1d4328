"""Run pipeline stages with retries, timeouts and a run summary."""

import json
import logging
import sys
import time
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import asdict, dataclass
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

T = TypeVar("T")
_CANCEL_INTERVAL_SECONDS = 0.5


@dataclass(frozen=True)
class Stage:
    """An idempotent action with a retry limit and an optional per-attempt timeout in seconds."""

    name: str
    action: Callable[[], object]
    retries: int
    time_limit: float | None = None


@dataclass(frozen=True)
class StageResult:
    """The result of a stage, with status "succeeded", "failed" or "skipped".

    `error` is the most recent error. `outcome` is the action's return value, such as row counts.
    """

    name: str
    status: str
    attempts: int = 0
    seconds: float = 0.0
    error: str | None = None
    outcome: str | None = None


class RunFailed(RuntimeError):
    """Raised when a stage exhausts its retries. `summary` covers every stage of the run."""

    def __init__(self, summary: list[StageResult]):
        failures = (
            f"{stage.name}: {stage.error}"
            for stage in summary
            if stage.status == "failed"
        )
        super().__init__("; ".join(failures))
        self.summary = summary


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently to make use of otherwise idle cores."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def run_stages(
    spark: SparkSession, steps: Sequence[Sequence[Stage]]
) -> list[StageResult]:
    """Run the steps sequentially and the stages within each step concurrently.

    Return the summary and write it to stderr as one JSON line per stage. If a stage fails, skip
    the remaining steps and raise `RunFailed`.
    """
    summary: list[StageResult] = []
    failed = False
    for step in steps:
        if failed:
            results = [StageResult(stage.name, "skipped") for stage in step]
        else:
            results = run_concurrently(
                spark, [partial(_run_stage, spark, stage) for stage in step]
            )
            failed = any(result.status == "failed" for result in results)
        for result in results:
            print(json.dumps(asdict(result)), file=sys.stderr)
        summary += results
    if failed:
        raise RunFailed(summary)
    return summary


def _run_stage(spark: SparkSession, stage: Stage) -> StageResult:
    start_time = time.monotonic()
    status = "failed"
    attempts = 0
    error = None
    outcome = None
    while status == "failed" and attempts <= stage.retries:
        attempts += 1
        try:
            outcome, status = _run_with_timeout(spark, stage), "succeeded"
        except Exception as exc:
            error = f"{type(exc).__name__}: {exc}"
            log.warning("Attempt %d of %s failed", attempts, stage.name, exc_info=True)
    elapsed = round(time.monotonic() - start_time, 3)
    return StageResult(
        stage.name,
        status,
        attempts,
        elapsed,
        error,
        None if outcome is None else str(outcome),
    )


def _run_with_timeout(spark: SparkSession, stage: Stage) -> object:
    """Run the action once. On timeout, keep cancelling its Spark jobs until it exits, so that a
    retry never overlaps with the previous attempt.
    """
    job_tag = f"{stage.name}-{uuid.uuid4().hex}"

    @inheritable_thread_target(spark)
    def run_with_job_tag() -> object:
        spark.sparkContext.addJobTag(job_tag)
        return stage.action()

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(run_with_job_tag)
        if wait([future], stage.time_limit).done:
            return future.result()
        while not future.done():
            spark.sparkContext.cancelJobsWithTag(job_tag)
            wait([future], _CANCEL_INTERVAL_SECONDS)
    raise TimeoutError(f"{stage.name} took more than {stage.time_limit} s")
