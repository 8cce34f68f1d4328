"""Upsert pending messages into tables built from raw data and report the changes."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, expr, greatest

from feederlake.grid import Grid
from feederlake.jobs import drills
from feederlake.jobs.layers import LayerBuild
from feederlake.jobs.merges import LayerRefresh
from feederlake.jobs.stages import run_concurrently
from feederlake.operators.profiles import union_with_label
from feederlake.reports import controls
from feederlake.schemas import EVENTS, READINGS, Feed
from feederlake.session import materialize
from feederlake.sources.codec import decode, with_load_lineage
from feederlake.sources.lake import CONTINUITY_TABLE, HEALTH_TABLE, LOSSES_TABLE, Lake
from feederlake.sources.topics import Broker, Topic


def upsert_curated_events(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert new, late and corrected events into the curated table and report per-row outcomes."""
    grid, lake = Grid(spark, folder), Lake(spark)
    build = LayerBuild(
        lake, substations=grid.table("substations"), exports={EVENTS: grid.raw_events}
    )
    _, loads = run_concurrently(
        spark, [build.build_events, partial(_read_pending_loads, build, grid.topics)]
    )
    before_df = lake.events.read()
    _create_layer_refresh(build, loads).build_events()
    return controls.event_merge_outcomes(
        before_df, lake.events.read(), loads[EVENTS]
    ).select(
        "evento_id",
        "outcome",
        "tipo_evento",
        "status",
        "alimentador_id",
        "regional",
        "clientes_afetados",
        "ts_evento",
        "duracao_interrupcao_min",
        "classe_aneel",
        "score_criticidade",
        "_ano",
        "_mes",
    )


def upsert_curated_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert new, late and corrected readings, recomputing the affected deltas and scores."""
    grid, lake = Grid(spark, folder), Lake(spark)
    build = LayerBuild(lake, exports={READINGS: grid.raw_readings})
    _, loads = run_concurrently(
        spark, [build.build_readings, partial(_read_pending_loads, build, grid.topics)]
    )
    before_df = lake.readings.read()
    _create_layer_refresh(build, loads).build_readings()
    return controls.merge_outcomes(
        before_df, lake.readings.read(), loads[READINGS], READINGS
    ).select(
        "leitura_id",
        "outcome",
        "medidor_id",
        "alimentador_id",
        "ts_leitura",
        "kwh_ativo",
        "intervalo_real_min",
        "delta_kwh",
        "score_anomalia",
        "score_fraude",
        "nivel_suspeita",
    )


def upsert_monthly_continuity(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert a new load into the continuity table and return restated and previous values."""
    [snapshots] = _restate_indicators(Grid(spark, folder), [CONTINUITY_TABLE])
    return controls.restated_continuity(*snapshots)


def upsert_health_and_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert a load into the health and loss tables and compare old and new feeder classes."""
    health_snapshots, loss_snapshots = _restate_indicators(
        Grid(spark, folder), [HEALTH_TABLE, LOSSES_TABLE]
    )
    comparisons = {
        HEALTH_TABLE: controls.reclassified_feeders(
            *health_snapshots, "indice_saude", "classificacao_saude"
        ),
        LOSSES_TABLE: controls.reclassified_feeders(
            *loss_snapshots, "total_perda_estimada_rs", "nivel_risco_perda"
        ),
    }
    return union_with_label("table_name", comparisons)


def refresh_all_layers(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    broker: Broker | None = None,
) -> DataFrame:
    """Upsert one load into all five derived tables, recovering from a simulated mid-run failure.

    Read pending messages from `broker` if given, otherwise from `folder`. Return each table's
    before and after totals. `python -m feederlake refresh` runs the same job without the failure.
    """
    grid = Grid(spark, folder)
    lake = Lake(spark, target)
    build = LayerBuild(
        lake, substations=grid.table("substations"), exports=grid.raw_tables
    )
    topics = (
        {feed: broker.topic(spark, feed) for feed in grid.topics}
        if broker
        else grid.topics
    )
    _, loads = run_concurrently(
        spark,
        [
            partial(build.run, ["silver", "gold"]),
            partial(_read_pending_loads, build, topics),
        ],
    )
    before_dfs = {name: table.read() for name, table in lake.derived.items()}
    drills.simulate_refresh_recovery(_create_layer_refresh(build, loads))
    return controls.refresh_totals(before_dfs, lake)


def _read_pending_loads(
    build: LayerBuild, topics: Mapping[Feed, Topic]
) -> dict[Feed, DataFrame]:
    """Read pending messages for the build's feeds, with ingest times later than its raw rows."""

    def read_feed(feed: Feed) -> DataFrame:
        last_ingest_time = build.raw(feed).agg(F.max("_ingest_timestamp")).scalar()
        ingest_time = greatest(
            current_timestamp(), last_ingest_time + expr("INTERVAL 1 SECOND")
        )
        return materialize(
            with_load_lineage(decode(topics[feed].snapshot(), feed), ingest_time, 0)
        )

    return {feed: read_feed(feed) for feed in build.exports}


def _create_layer_refresh(
    build: LayerBuild, loads: Mapping[Feed, DataFrame]
) -> LayerRefresh:
    exports = {
        feed: build.exports[feed].unionByName(load_df)
        for feed, load_df in loads.items()
    }
    return LayerRefresh(build.lake, substations=build.substations, exports=exports)


def _restate_indicators(
    grid: Grid, table_names: Sequence[str]
) -> list[tuple[DataFrame, DataFrame]]:
    """Apply a load via the stored curated tables and return (before, after) indicator snapshots."""
    spark, lake = grid.spark, Lake(grid.spark)

    def build_and_read_indicators(job: LayerBuild) -> list[DataFrame]:
        run_concurrently(spark, [job.build_events, job.build_readings])
        run_concurrently(
            spark, [partial(job.build_indicator, name) for name in table_names]
        )
        return [lake.derived[name].read() for name in table_names]

    build = LayerBuild(
        lake, substations=grid.table("substations"), exports=grid.raw_tables
    )
    before_dfs, loads = run_concurrently(
        spark,
        [
            partial(build_and_read_indicators, build),
            partial(_read_pending_loads, build, grid.topics),
        ],
    )
    return list(
        zip(before_dfs, build_and_read_indicators(_create_layer_refresh(build, loads)))
    )
