"""DuckDB SQL equivalents of `queries.live`, processing all messages as a single batch."""

from feederlake.queries.common_sql import count_where, parse_iso_timestamp
from feederlake.queries.events_sql import DEDUPLICATED_EVENT_PAIRS
from feederlake.queries.messages_sql import (
    DECODED_ALARMS,
    DECODED_EVENTS,
    DECODED_READINGS,
)
from feederlake.queries.readings_sql import VOLTAGE_COLUMNS

_BROKER_ORDER = "ORDER BY _kafka_timestamp, _kafka_partition, _kafka_offset"


def _deduplicate_by_first_arrival(messages_sql: str, id_column: str) -> str:
    return f"""FROM ({messages_sql}) WHERE {id_column} IS NOT NULL
               QUALIFY row_number() OVER (PARTITION BY {id_column} {_BROKER_ORDER}) = 1"""


def _drop_late_records(
    decoded_sql: str, raw_time_column: str, event_time_column: str, max_delay_hours: int
) -> str:
    return f"""FROM (SELECT *, {parse_iso_timestamp(raw_time_column)} AS {event_time_column} FROM ({decoded_sql}))
               WHERE alimentador_id IS NOT NULL
                 AND _kafka_timestamp <= {event_time_column} + INTERVAL {max_delay_hours} HOUR"""


def _last_event_value(column: str) -> str:
    return f"last({column} {_BROKER_ORDER}) FILTER (evento_id IS NOT NULL)"


EVENT_TOTALS = f"""
SELECT count(*) AS messages, count(evento_id) AS event_count,
       count(evento_id) FILTER (severidade IN ('CRITICO', 'ALTO')) AS alarm_count,
       coalesce(sum(clientes_afetados) FILTER (evento_id IS NOT NULL), 0)::BIGINT
           AS customers_affected,
       {_last_event_value("tipo_evento")} AS last_type,
       {_last_event_value("severidade")} AS last_severity,
       {_last_event_value("municipio")} AS last_town, {_last_event_value("alimentador_id")} AS last_feeder
FROM ({DECODED_EVENTS})
"""

READING_TOTALS = f"""
SELECT count(*) AS messages, count(leitura_id) AS readings,
       count(leitura_id) FILTER (is_anomalia_consumo) AS anomalies,
       count(leitura_id) FILTER (is_tensao_critica) AS critical_voltage,
       count(leitura_id) FILTER (is_possivel_fraude) AS possible_frauds
FROM ({DECODED_READINGS})
"""

TRACKED_OUTAGES = f"""
WITH kept AS ({_deduplicate_by_first_arrival(_drop_late_records(DECODED_EVENTS, "timestamp_evento", "ts_evento", 24), "evento_id")})
SELECT evento_id, pairs.alimentador_id, ts_inicio, ts_fim, duracao_interrupcao_min,
       clientes_afetados,
       CASE WHEN ts_fim IS NOT NULL THEN 'closed'
            WHEN (SELECT max(ts_evento) FROM kept) > ts_inicio + INTERVAL 6 HOUR THEN 'expired'
            ELSE 'open' END AS outage_state
FROM ({DEDUPLICATED_EVENT_PAIRS}) pairs JOIN kept USING (evento_id)
"""

FEEDER_VOLTAGE_SLOTS = f"""
WITH kept AS (
    {_deduplicate_by_first_arrival(_drop_late_records(DECODED_READINGS, "timestamp_leitura", "ts_leitura", 1), "leitura_id")})
SELECT alimentador_id, time_bucket(INTERVAL 15 MINUTE, ts_leitura) AS slot_start,
       count(*) AS readings, {count_where("classe_tensao_aneel = 'CRITICA'")} AS critical_readings,
       {count_where("classe_tensao_aneel = 'PRECARIA'")} AS precarious_readings,
       max(desvio_tensao_pct) AS max_deviation_pct
FROM (SELECT *, {VOLTAGE_COLUMNS} FROM kept) GROUP BY ALL
"""

_HIGH_SEVERITY_EVENTS = (
    f"FROM ({DECODED_EVENTS}) WHERE severidade IN ('CRITICO', 'ALTO')"
)

MATCHED_ALARMS = f"""
SELECT e.evento_id, a.alarme_id,
       CASE WHEN a.alarme_id IS NULL THEN 'no_alarm' WHEN e.evento_id IS NULL THEN 'no_event'
            ELSE 'matched' END AS outcome,
       e._kafka_timestamp AS event_time, a._kafka_timestamp AS alarm_time
FROM ({_deduplicate_by_first_arrival(_HIGH_SEVERITY_EVENTS, "evento_id")}) e FULL JOIN ({_deduplicate_by_first_arrival(DECODED_ALARMS, "alarme_id")}) a
  ON a.evento_id_origem = e.evento_id
 AND a._kafka_timestamp BETWEEN e._kafka_timestamp - INTERVAL 10 MINUTE
                            AND e._kafka_timestamp + INTERVAL 10 MINUTE
"""
