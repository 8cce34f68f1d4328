"""DuckDB SQL equivalents of the queries in `queries.runs`."""

from feederlake.queries.common_sql import count_where
from feederlake.queries.continuity_sql import MONTHLY_CONTINUITY
from feederlake.queries.events_sql import CURATED_EVENTS
from feederlake.queries.health_sql import FEEDER_HEALTH
from feederlake.queries.losses_sql import FEEDER_LOSSES
from feederlake.queries.messages_sql import DECODED_EVENTS, DECODED_READINGS
from feederlake.queries.readings_sql import CURATED_READINGS


def _as_latest_load(decoded_sql: str) -> str:
    return f"""
    SELECT * REPLACE (make_timestamptz(epoch_us(_kafka_timestamp)) AS _kafka_timestamp),
           TIMESTAMPTZ '9999-01-01 00:00:00+00' AS _ingest_timestamp, 0::BIGINT AS _batch_id
    FROM ({decoded_sql})"""


def _select_control_totals(
    table_name: str, control_column: str, key_columns: str = ""
) -> str:
    return f"""SELECT '{table_name}' AS table_name, {key_columns} count(*) AS row_count,
                      coalesce(sum({control_column}), 0)::DOUBLE AS control_total"""


def _with_raw_row_counts(curated_sql: str, raw_table: str, key: str) -> str:
    return f"""({curated_sql}) JOIN (SELECT {key} AS id, count(*) AS raw_copies FROM {raw_table} GROUP BY id)
               ON id IS NOT DISTINCT FROM {key}"""


EVENT_LOAD = _as_latest_load(DECODED_EVENTS)
READING_LOAD = _as_latest_load(DECODED_READINGS)

ALL_TABLE_TOTALS = f"""
WITH grid_events AS MATERIALIZED ({EVENT_LOAD}), meter_readings AS MATERIALIZED ({READING_LOAD})
{_select_control_totals("eventos_rede_raw", "clientes_afetados")} FROM grid_events
UNION ALL {_select_control_totals("leituras_medidor_raw", "kwh_ativo")} FROM meter_readings
UNION ALL {_select_control_totals("eventos_rede_enriquecido", "score_criticidade")} FROM ({CURATED_EVENTS})
UNION ALL {_select_control_totals("leituras_medidor_norm", "score_fraude")} FROM ({CURATED_READINGS})
UNION ALL {_select_control_totals("kpi_dec_fec_mensal", "dec_horas")} FROM ({MONTHLY_CONTINUITY})
UNION ALL {_select_control_totals("saude_ativo_alimentador", "indice_saude")} FROM ({FEEDER_HEALTH})
UNION ALL {_select_control_totals("perdas_comerciais_regional", "total_perda_estimada_rs")} FROM ({FEEDER_LOSSES})
"""

CURATED_PARTITION_TOTALS = f"""
SELECT 'eventos_rede_enriquecido' AS table_name, _ano, _mes, regional AS place,
       count(*) AS row_count, sum(raw_copies)::BIGINT AS raw_rows,
       sum(score_criticidade) AS control_total
FROM {_with_raw_row_counts(CURATED_EVENTS, "grid_events", "evento_id")} GROUP BY ALL
UNION ALL
SELECT 'leituras_medidor_norm', _ano, _mes, subestacao_id, count(*), sum(raw_copies)::BIGINT,
       sum(score_fraude)
FROM {_with_raw_row_counts(CURATED_READINGS, "meter_readings", "leitura_id")} GROUP BY ALL
"""

INDICATOR_REGION_TOTALS = f"""
{_select_control_totals("kpi_dec_fec_mensal", "dec_horas", "regional,")},
    {count_where("violacao_alguma")} AS alert_rows
FROM ({MONTHLY_CONTINUITY}) GROUP BY regional
UNION ALL
{_select_control_totals("saude_ativo_alimentador", "indice_saude", "regional,")},
    {count_where("classificacao_saude = 'CRITICO'")}
FROM ({FEEDER_HEALTH}) GROUP BY regional
UNION ALL
{_select_control_totals("perdas_comerciais_regional", "total_perda_estimada_rs", "regional,")},
    {count_where("nivel_risco_perda = 'CRITICO'")}
FROM ({FEEDER_LOSSES}) GROUP BY regional
"""

READINGS_STORED_ONCE = f"""
SELECT _kafka_partition, _kafka_offset, 1::BIGINT AS copies, leitura_id, medidor_id, kwh_ativo
FROM ({DECODED_READINGS})
"""

EVENTS_AFTER_REPLAY = f"""
WITH grid_events AS MATERIALIZED ({EVENT_LOAD})
SELECT evento_id, 2 * raw_copies AS raw_copies, _kafka_partition, _kafka_offset, status,
       duracao_interrupcao_min, classe_aneel, score_criticidade
FROM {_with_raw_row_counts(CURATED_EVENTS, "grid_events", "evento_id")}
"""

SUBSTATION_OVERVIEW = f"""
SELECT regional, subestacao_id, count(classe_aneel) AS events, count(score_fraude) AS readings,
       {count_where("is_suspeita_fraude")} AS suspect_readings, count(tipo_area) AS feeder_months,
       {count_where("violacao_alguma")} AS violations,
       {count_where("classificacao_saude = 'CRITICO'")} AS critical_feeders,
       min(indice_saude) AS worst_health, coalesce(sum(total_perda_estimada_rs), 0) AS total_loss
FROM (FROM ({CURATED_EVENTS}) UNION ALL BY NAME FROM ({CURATED_READINGS})
      UNION ALL BY NAME FROM ({MONTHLY_CONTINUITY}) UNION ALL BY NAME FROM ({FEEDER_HEALTH})
      UNION ALL BY NAME FROM ({FEEDER_LOSSES}))
GROUP BY ALL
"""
