"""Tests for the physical plan properties that determine scalability."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from feederlake.grid import Grid
from feederlake.plans.continuity import continuity_on_served_customers
from feederlake.queries import losses, network, readings
from feederlake.reports import raw as raw_reports
from feederlake.schemas import EVENTS
from feederlake.sources.codec import decode


@pytest.fixture
def grid(spark, data_root, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    return Grid(spark, str(data_root / "sf0.001"))


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain()
        return capsys.readouterr().out

    return capture_plan


def count_shuffles(plan):
    return len(re.findall(r"- Exchange ", plan))


def get_scanned_columns(plan):
    return set(re.findall(r"(\w+):", "".join(re.findall(r"ReadSchema: (.*)", plan))))


@pytest.mark.parametrize(("table", "most"), [("events", 2), ("health", 4)])
def test_table_plans_have_one_scan_and_bounded_shuffles(grid, plan_of, table, most):
    plan = plan_of(getattr(grid, table))
    assert count_shuffles(plan) <= most
    assert plan.count("grid_events.parquet") + plan.count("meter_readings.parquet") == 1


@pytest.mark.parametrize(
    "query",
    [
        losses.losses_vs_health,
        network.region_status_counts,
        network.feeder_leaderboards,
        readings.suspect_meters,
    ],
)
def test_report_scans_each_raw_table_at_most_once_across_jobs(
    grid, plan_of, monkeypatch, query
):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(plan_of(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    combined_plans = plan_of(query(grid.spark, grid.folder)) + "".join(plans)
    assert combined_plans.count("meter_readings.parquet") == 1
    assert combined_plans.count("grid_events.parquet") <= 1


def test_indicators_avoid_python_udfs_and_cartesian_or_nested_loop_joins(grid, plan_of):
    reference_dfs = grid.table("feeders"), grid.table("continuity_limits")
    served_continuity_df = continuity_on_served_customers(
        grid.timed_events, *reference_dfs
    )
    for df in (grid.continuity, grid.health, grid.losses, served_continuity_df):
        assert not re.search("Python|Pandas|CartesianProduct|NestedLoop", plan_of(df))


def test_partial_dedup_runs_before_shuffle(grid, plan_of):
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial", plan_of(grid.kept_readings)
    )


def test_indicators_prune_unused_columns(grid, plan_of):
    unused_columns = {
        "alimentador_nome",
        "timestamp_ingestao",
        "timestamp_leitura",
        "kwh_ativo",
    }
    scanned_columns = get_scanned_columns(plan_of(grid.continuity))
    assert "cliente_id" in scanned_columns
    assert not scanned_columns & unused_columns


def test_filters_are_pushed_down_and_rankings_do_not_shuffle(grid, plan_of):
    flagged_plan = plan_of(raw_reports.flagged_readings(grid.raw_readings))
    assert "EqualTo(is_possivel_fraude,true)" in flagged_plan
    assert count_shuffles(plan_of(raw_reports.latest_readings(grid.raw_readings))) == 0


def test_messages_are_parsed_once_even_when_filtered(grid, plan_of):
    high_severity_df = decode(grid.topic(EVENTS).snapshot(), EVENTS).where(
        col("severidade") == "ALTO"
    )
    assert plan_of(high_severity_df).count("from_json") == 1
