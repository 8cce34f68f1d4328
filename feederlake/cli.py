"""Build, refresh and query the tables of an electricity distribution network."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import replace
from pathlib import Path

from pyspark.sql import DataFrame

from feederlake.grid import Grid
from feederlake.jobs.layers import STAGE_TIME_LIMIT_SECONDS, LayerBuild
from feederlake.jobs.merges import LayerRefresh
from feederlake.jobs.publishing import publish_alarms, publish_records
from feederlake.jobs.screening import FeedValidation
from feederlake.jobs.stages import RunFailed
from feederlake.policy import DEFAULT_POLICY, Policy
from feederlake.queries import catalog
from feederlake.schemas import ALARMS, EVENTS, READINGS, Feed
from feederlake.session import build_session
from feederlake.sources.lake import DEFAULT_SCHEMAS, LAYERS, Lake
from feederlake.sources.topics import Broker, FileTopic, KafkaTopic, Topic
from feederlake.streaming.ingest import RawLoader, following
from feederlake.streaming.monitors import AlarmMatcher, OutageTracker, VoltageMonitor
from feederlake.streaming.running import (
    TRIGGER_SECONDS,
    run_until_drained,
    running,
    await_queries,
)
from feederlake.streaming.totals import EventTotals, ReadingTotals

_FEEDS = {feed.kind: feed for feed in (EVENTS, READINGS, ALARMS)}

# Maps each streaming monitor's name to its class and input feeds.
_MONITORS = {
    monitor.name: (monitor, feeds)
    for monitor, feeds in (
        (EventTotals, [EVENTS]),
        (ReadingTotals, [READINGS]),
        (OutageTracker, [EVENTS]),
        (VoltageMonitor, [READINGS]),
        (AlarmMatcher, [EVENTS, ALARMS]),
    )
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    return args.command(args) or 0


def _list_queries(_args: argparse.Namespace) -> None:
    """List the built-in queries and their descriptions."""
    for name, query in catalog().items():
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")


def _run_query(args: argparse.Namespace) -> None:
    """Run a built-in query."""
    _output_result(catalog()[args.name](build_session(), args.folder), args)


def _run_sql(args: argparse.Namespace) -> None:
    """Run Spark SQL over the stored tables, such as gold.kpi_dec_fec_mensal."""
    lake = _lake(args)
    lake.register()
    _output_result(lake.spark.sql(args.statement), args)


def _run_pipeline(args: argparse.Namespace) -> int:
    """Drain the topics and rebuild the curated and indicator tables."""
    return _run_build_job(LayerBuild, args)


def _refresh_tables(args: argparse.Namespace) -> int:
    """Merge unprocessed raw batches into the curated and indicator tables."""
    return _run_build_job(LayerRefresh, args)


def _run_build_job(job_cls: type[LayerBuild], args: argparse.Namespace) -> int:
    grid = _create_grid(args)
    job = job_cls(
        _lake(args),
        topics=_get_topics(args, _get_feeds(args)),
        substations=grid.table("substations") if "silver" in args.layers else None,
        exports=grid.exports,
        policy=args.policy,
        time_limit=args.time_limit,
    )
    try:
        job.run(args.layers)
    except RunFailed:
        return 1
    return 0


def _stream_topics(args: argparse.Namespace) -> None:
    """Stream the topics into the raw tables."""
    lake = _lake(args)
    topics = _get_topics(args, _get_feeds(args))
    if args.once:
        for feed, topic in topics.items():
            RawLoader(lake, feed, topic).drain()
    else:
        with following(lake, topics, args.every) as queries:
            await_queries(queries)


def _run_monitor(args: argparse.Namespace) -> None:
    """Run a streaming monitor that keeps its output table up to date."""
    monitor_cls, feeds = _MONITORS[args.name]
    monitor = monitor_cls(_lake(args), *_get_topics(args, feeds).values())
    if args.once:
        run_until_drained(monitor.writer())
    else:
        with running(monitor.writer(), args.every) as query:
            await_queries([query])
    _output_result(monitor.read(), args)


def _validate_topic(args: argparse.Namespace) -> None:
    """Validate a topic's messages, quarantine invalid ones and count them by reason."""
    feed = _FEEDS[args.feed]
    validation = FeedValidation(_lake(args), feed)
    validation.run(_get_topics(args, [feed])[feed].snapshot())
    validation.quarantine().groupBy("reason").count().show()


def _publish(args: argparse.Namespace) -> None:
    """Publish stored events, readings, or alarms derived from the events to a topic."""
    grid, feed = _create_grid(args), _FEEDS[args.feed]
    if args.kafka:
        topic = KafkaTopic(grid.spark, _create_broker(args), args.destination)
    else:
        topic = FileTopic(grid.spark, args.destination)
    if feed is ALARMS:
        publish_alarms(grid.raw_events, topic)
    else:
        publish_records(grid.raw(feed), feed, topic)


def _policy(path: str) -> Policy:
    return Policy(**json.loads(Path(path).read_text()))


def _get_feeds(args: argparse.Namespace) -> list[Feed]:
    return [_FEEDS[kind] for kind in args.feeds]


def _parse_setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _create_grid(args: argparse.Namespace) -> Grid:
    return Grid(build_session(), args.folder, lake=_lake(args))


def _lake(args: argparse.Namespace) -> Lake:
    schemas = DEFAULT_SCHEMAS | dict(args.schema)
    return Lake(build_session(), args.target or args.folder, args.format, schemas)


def _create_broker(args: argparse.Namespace) -> Broker:
    settings = {
        "topic_names": dict(args.topic),
        "extra_options": dict(args.broker_option),
    }
    return replace(Broker.from_environment(), **settings)


def _get_topics(args: argparse.Namespace, feeds: Sequence[Feed]) -> dict[Feed, Topic]:
    grid = _create_grid(args)
    if not args.kafka:
        return {feed: grid.topic(feed, args.batch_size) for feed in feeds}
    return {
        feed: _create_broker(args).topic(grid.spark, feed, args.batch_size)
        for feed in feeds
    }


def _output_result(result_df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    folder, target, source, feeds, policy, streaming, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(7)
    )
    folder.add_argument("folder", help="the data folder")
    target.add_argument(
        "--target", help="where tables are stored (default: the data folder)"
    )
    target.add_argument(
        "--format", default="parquet", help="the file format of new tables"
    )
    key_value_opts = {"type": _parse_setting, "action": "append", "default": []}
    target.add_argument(
        "--schema",
        metavar="LAYER=NAME",
        help="a layer's catalog schema",
        **key_value_opts,
    )
    source.add_argument(
        "--kafka", action="store_true", help="use a broker instead of files"
    )
    source.add_argument(
        "--topic", metavar="FEED=NAME", help="a feed's topic", **key_value_opts
    )
    source.add_argument(
        "--broker-option",
        metavar="NAME=VALUE",
        help="for Spark's Kafka source",
        **key_value_opts,
    )
    source.add_argument(
        "--batch-size", type=int, help="messages per batch; without --kafka, files"
    )
    feeds.add_argument(
        "--feeds", nargs="+", choices=_FEEDS, default=[EVENTS.kind, READINGS.kind]
    )
    policy.add_argument(
        "--policy",
        type=_policy,
        default=DEFAULT_POLICY,
        help="a JSON file with fields of Policy",
    )
    streaming.add_argument(
        "--every", type=int, default=TRIGGER_SECONDS, help="seconds between batches"
    )
    streaming.add_argument(
        "--once", action="store_true", help="stop when the backlog is done"
    )
    output.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    output.add_argument(
        "--show", type=int, default=20, help="rows to print without --output"
    )

    parser = argparse.ArgumentParser(prog="feederlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, command: Callable, *parents: argparse.ArgumentParser):
        subparser = subparsers.add_parser(name, help=command.__doc__, parents=parents)
        subparser.set_defaults(command=command)
        return subparser

    for name, command, layers in (
        ("run", _run_pipeline, LAYERS),
        ("refresh", _refresh_tables, LAYERS[1:]),
    ):
        build = add_command(name, command, folder, target, source, feeds, policy)
        build.add_argument("--layers", nargs="+", choices=LAYERS, default=layers)
        build.add_argument(
            "--time-limit",
            type=float,
            default=STAGE_TIME_LIMIT_SECONDS,
            help="seconds per attempt",
        )
    add_command("follow", _stream_topics, folder, target, source, feeds, streaming)
    monitor = add_command(
        "monitor", _run_monitor, folder, target, source, streaming, output
    )
    monitor.add_argument("name", choices=_MONITORS)
    add_command("screen", _validate_topic, folder, target, source).add_argument(
        "feed", choices=_FEEDS
    )
    publish = add_command("publish", _publish, folder, target, source)
    publish.add_argument("feed", choices=_FEEDS)
    publish.add_argument("destination", help="a folder; with --kafka, a topic")
    add_command("list", _list_queries)
    add_command("query", _run_query, folder, output).add_argument(
        "name", choices=catalog(), metavar="name"
    )
    add_command("sql", _run_sql, folder, target, output).add_argument("statement")
    return parser
