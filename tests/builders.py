"""Builders for small test inputs. All IDs, locations and measurements are synthetic."""

import itertools
import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from feederlake.schemas import EVENTS, INPUT_TABLES, MESSAGE_FIELDS, READINGS

NOON = datetime(2026, 1, 14, 12, tzinfo=UTC)
DEFAULT_LOCATION = {
    "alimentador_id": "S1-AL01",
    "subestacao_id": "S1",
    "regional": "Norte",
    "municipio": "Vila",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_offsets = itertools.count()


def at(**delta):
    """Return NOON offset by the given timedelta arguments."""
    return NOON + timedelta(**delta)


def to_collected_timestamp(time):
    """Drop the time zone to match the naive timestamps collected from Spark in these tests."""
    return time.replace(tzinfo=None)


def _make_lineage_fields():
    return {
        "_kafka_partition": 0,
        "_kafka_offset": next(_offsets),
        "_kafka_timestamp": NOON,
        "_kafka_topic": "topic",
        "_ingest_timestamp": NOON,
        "_batch_id": 0,
        "_ano": NOON.year,
        "_mes": NOON.month,
        "_dia": NOON.day,
    }


def make_event(evento_id, tipo_evento="FALHA_EQUIPAMENTO", time=NOON, **fields):
    """Build a raw event row. Offsets increase with each call, so call order is ingestion order."""
    return {
        "evento_id": evento_id,
        "tipo_evento": tipo_evento,
        "severidade": "BAIXO",
        "clientes_afetados": 0,
        "duracao_estimada_min": 0,
        "precipitacao_mm": 0.0,
        "velocidade_vento_kmh": 0.0,
        "timestamp_evento": time and time.isoformat(),
        **DEFAULT_LOCATION,
        **_make_lineage_fields(),
        **fields,
    }


def make_reading(leitura_id, kwh=0.0, time=NOON, **fields):
    """Build a raw reading row. Offsets increase with each call, so call order is ingestion order."""
    return {
        "leitura_id": leitura_id,
        "medidor_id": "M1",
        "cliente_id": "C1",
        "tipo_medidor": "RESIDENCIAL",
        "kwh_ativo": kwh,
        "tensao_v": 220.0,
        "timestamp_leitura": time and time.isoformat(),
        **DEFAULT_LOCATION,
        **_make_lineage_fields(),
        **fields,
    }


def message(value, time=NOON, partition=0):
    """Build a Kafka message from raw bytes, or from a row's payload serialised as JSON."""
    if isinstance(value, dict):
        value = json.dumps(
            {k: v for k, v in value.items() if not k.startswith("_")}
        ).encode()
    return {
        "msg_key": b"S1",
        "msg_value": value,
        "msg_topic": "topic",
        "msg_partition": partition,
        "msg_offset": next(_offsets),
        "msg_timestamp": time,
    }


def _to_arrow_table(fields, rows):
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in fields.items()})
    records = [row if isinstance(row, dict) else dict(zip(fields, row)) for row in rows]
    return pa.Table.from_pylist(records, schema)


def make_df(spark, fields, rows):
    """Create a DataFrame from tuples or dicts; missing fields are null."""
    return spark.createDataFrame(_to_arrow_table(fields, rows))


def table(spark, name, rows=()):
    return make_df(spark, INPUT_TABLES[name], rows)


def raw_events(spark, rows):
    return make_df(spark, EVENTS.raw_fields, rows)


def raw_readings(spark, rows):
    return make_df(spark, READINGS.raw_fields, rows)


def add_parquet_file(folder, name, rows):
    """Append one Parquet file to an input table or topic in a data folder."""
    path = Path(folder) / f"{name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    fields = INPUT_TABLES.get(name, MESSAGE_FIELDS)
    pq.write_table(
        _to_arrow_table(fields, rows), path / f"{len(list(path.iterdir())):04d}.parquet"
    )


def collect_by_key(df, key, *columns):
    """Collect `columns` into a dict by unique `key`; a single column is not wrapped in a tuple."""
    pairs = [(row[0], row[1:]) for row in df.select(key, *columns).collect()]
    assert len(dict(pairs)) == len(pairs), f"{key} repeats"
    return {key: values if len(columns) > 1 else values[0] for key, values in pairs}
