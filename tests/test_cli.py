"""Tests for the command-line interface."""

import json
import re

from feederlake.cli import main
from feederlake.grid import Grid
from feederlake.queries import catalog
from feederlake.schemas import ALARMS
from tests.builders import add_parquet_file, make_event, message, make_reading


def read_json_summaries(capsys):
    return [
        json.loads(line)
        for line in capsys.readouterr().err.splitlines()
        if line[:1] == "{"
    ]


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(catalog())
    assert all(line.endswith(".") for line in lines)


def test_run_builds_queryable_tables(spark, tmp_path, capsys):
    data_dir = str(tmp_path / "data")
    outage = make_event("e", clientes_afetados=3, duracao_estimada_min=600)
    add_parquet_file(data_dir, "event_messages", [message(outage)])
    add_parquet_file(data_dir, "reading_messages", [message(make_reading("r"))])
    add_parquet_file(data_dir, "substations", [])
    add_parquet_file(
        data_dir, "meter_readings", [make_reading("exported"), make_reading("r")]
    )
    (tmp_path / "policy.json").write_text('{"dec_limits": {"URBANA": 20}}')

    assert main(["run", data_dir, "--policy", str(tmp_path / "policy.json")]) == 0
    summary = read_json_summaries(capsys)
    assert [stage["status"] for stage in summary] == ["succeeded"] * 7
    assert summary[3]["outcome"] == "Curation(read=3, kept=2, removed=1)"
    assert Grid(spark, data_dir).raw_readings.count() == 3

    main(["query", data_dir, "dec_violations", "--output", str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).first().pct_limite_dec == 150.0
    main(["sql", data_dir, "SELECT semaforo_dec FROM gold.kpi_dec_fec_mensal"])
    assert "VERMELHO" in capsys.readouterr().out
    main(["monitor", data_dir, "event_totals", "--once"])
    assert "FALHA_EQUIPAMENTO" in capsys.readouterr().out


def test_published_alarms_can_be_validated_and_ingested(spark, tmp_path, capsys):
    data_dir = str(tmp_path / "data")
    severe_events = [
        make_event("sound", severidade="ALTO"),
        make_event("untimed", time=None, severidade="ALTO"),
    ]
    add_parquet_file(data_dir, "grid_events", [*severe_events, make_event("mild")])

    main(["publish", data_dir, "alarm", f"{data_dir}/alarm_messages.parquet"])
    main(["screen", data_dir, "alarm"])
    assert re.search(r"missing_field\| +1\|", capsys.readouterr().out)
    main(["follow", data_dir, "--feeds", "alarm", "--once"])
    ingested_alarms = Grid(spark, data_dir).raw(ALARMS).collect()
    assert sorted(alarm.evento_id_origem for alarm in ingested_alarms) == [
        "sound",
        "untimed",
    ]


def test_failed_run_prints_summary_and_exits_nonzero(spark, tmp_path, capsys):
    assert main(["run", str(tmp_path), "--layers", "gold"]) == 1
    summary = read_json_summaries(capsys)
    assert [stage["status"] for stage in summary] == ["failed", "skipped", "skipped"]
