"""DuckDB SQL equivalents of the queries in `queries.messages`."""

from feederlake.queries.common_sql import (
    count_where,
    parse_iso_timestamp,
    select_latest_records,
    to_utc,
)
from feederlake.schemas import ALARMS, EVENTS, READINGS, Feed

# JSON types compatible with each column type. String columns accept any JSON type.
_COMPATIBLE_JSON_TYPES = {
    "double": "('DOUBLE', 'BIGINT', 'UBIGINT')",
    "int": "('BIGINT', 'UBIGINT')",
    "boolean": "('BOOLEAN')",
}


def _extract_field(name: str, data_type: str) -> str:
    raw_value = f"json_extract_string(doc, '$.{name}')"
    if data_type == "string":
        return f"{raw_value} AS {name}"
    is_compatible = f"json_type(doc, '$.{name}') IN {_COMPATIBLE_JSON_TYPES[data_type]}"
    return f"CASE WHEN {is_compatible} THEN try_cast({raw_value} AS {data_type}) END AS {name}"


def _select_parsed_messages(feed: Feed) -> str:
    return f"""
    SELECT *, {", ".join(_extract_field(*field) for field in feed.fields.items())}
    FROM (SELECT *, CASE WHEN try(json_type(body)) = 'OBJECT' THEN body END AS doc
          FROM (SELECT *, try(decode(msg_value)) AS body FROM {feed.kind}_messages))"""


def _select_decoded_messages(feed: Feed) -> str:
    return f"""
    SELECT {", ".join(feed.fields)}, decode(msg_key) AS _kafka_key,
           msg_partition AS _kafka_partition, msg_offset AS _kafka_offset,
           {to_utc("msg_timestamp")} AS _kafka_timestamp, msg_topic AS _kafka_topic,
           year(_kafka_timestamp)::INTEGER AS _ano, month(_kafka_timestamp)::INTEGER AS _mes,
           day(_kafka_timestamp)::INTEGER AS _dia
    FROM ({_select_parsed_messages(feed)})"""


def _select_rejected_messages(feed: Feed) -> str:
    required_fields = (feed.id_field, feed.time_field, *feed.required)
    unknown_label_checks = (
        f"{name} NOT IN {labels}" for name, labels in feed.labels.items()
    )
    type_mismatch_checks = (
        f"({name} IS NULL AND json_type(doc, '$.{name}') <> 'NULL')"
        for name in feed.fields
    )
    return f"""
    SELECT '{feed.kind}' AS kind, msg_partition, msg_offset, {feed.id_field} AS record_id,
           CASE WHEN doc IS NULL THEN 'unreadable'
                WHEN {" OR ".join(f"{name} IS NULL" for name in required_fields)} THEN 'missing_field'
                WHEN {parse_iso_timestamp(feed.time_field)} IS NULL THEN 'bad_time'
                WHEN {" OR ".join(unknown_label_checks)} THEN 'unknown_label'
                WHEN {" OR ".join(type_mismatch_checks)} THEN 'wrong_type' END AS reason
    FROM ({_select_parsed_messages(feed)}) WHERE reason IS NOT NULL"""


DECODED_EVENTS = _select_decoded_messages(EVENTS)
DECODED_READINGS = _select_decoded_messages(READINGS)
DECODED_ALARMS = _select_decoded_messages(ALARMS)
REJECTED_MESSAGES = f"{_select_rejected_messages(EVENTS)} UNION ALL {_select_rejected_messages(READINGS)}"

RAW_PARTITION_COUNTS = f"""
SELECT 'eventos_rede_raw' AS table_name, _ano, _mes, _dia, subestacao_id, count(*) AS row_count,
       {count_where("evento_id IS NULL")} AS rows_without_id
FROM ({DECODED_EVENTS}) GROUP BY ALL
UNION ALL
SELECT 'leituras_medidor_raw', _ano, _mes, _dia, subestacao_id, count(*),
       {count_where("leitura_id IS NULL")}
FROM ({DECODED_READINGS}) GROUP BY ALL
"""

TOPIC_BACKLOG = f"""
SELECT msg_topic, msg_partition, count(*) AS messages,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       last_offset - first_offset + 1 - count(DISTINCT msg_offset) AS missing_offsets,
       {to_utc("min(msg_timestamp)")} AS first_time, {to_utc("max(msg_timestamp)")} AS last_time,
       sum(coalesce(octet_length(msg_value), 0))::BIGINT AS value_bytes
FROM (FROM event_messages UNION ALL FROM reading_messages UNION ALL FROM alarm_messages)
GROUP BY msg_topic, msg_partition
"""

DERIVED_ALARMS = f"""
SELECT evento_id AS evento_id_origem, 'ALM-' || upper(md5(to_json([evento_id]))) AS alarme_id,
       'ALARME_' || tipo_evento AS tipo_alarme, severidade,
       'Alarme gerado a partir de evento: ' || tipo_evento AS descricao,
       subestacao_id, alimentador_id, equipamento_id, corrente_a AS valor_medido,
       0::DOUBLE AS valor_limite, 'A' AS unidade,
       'Despachar equipe de manutencao' AS acao_recomendada,
       severidade = 'CRITICO' AS requer_desligamento, timestamp_evento AS timestamp_alarme,
       '1.0.0' AS versao_schema
FROM ({select_latest_records("grid_events", "evento_id")}) WHERE severidade IN ('CRITICO', 'ALTO')
"""
