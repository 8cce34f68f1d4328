"""DuckDB SQL equivalents of the queries in `queries.network`."""

from feederlake.queries.common_sql import (
    IS_OUTAGE,
    FEEDER_KEY_COLUMNS,
    select_value_counts,
    select_latest_records,
)
from feederlake.queries.continuity_sql import CUSTOMER_BASE, MONTHLY_CONTINUITY
from feederlake.queries.events_sql import CURATED_EVENTS
from feederlake.queries.health_sql import FEEDER_HEALTH, FEEDER_RELIABILITY
from feederlake.queries.losses_sql import ENERGY_NOT_SUPPLIED, FEEDER_LOSSES
from feederlake.queries.readings_sql import CURATED_READINGS

TOPOLOGY_SUMMARY = """
WITH lines AS (
    SELECT *, (SELECT count(*) FROM equipment WHERE alimentador_id = feeders.id) AS devices
    FROM feeders)
SELECT 'network' AS tier, NULL AS node, count(DISTINCT se_regional) AS region_count,
       count(*) AS substation_count, (SELECT count(*) FROM feeders) AS feeder_count,
       (SELECT count(*) FROM equipment) AS device_count,
       (SELECT coalesce(sum(num_clientes), 0)::BIGINT FROM feeders) AS customers
FROM substations
UNION ALL
SELECT if(se_id IS NULL, 'region', 'substation'), coalesce(se_id, se_regional),
       count(DISTINCT se_regional), count(DISTINCT se_id), count(id),
       coalesce(sum(devices), 0)::BIGINT, coalesce(sum(num_clientes), 0)::BIGINT
FROM substations LEFT JOIN lines ON subestacao_id = se_id
GROUP BY GROUPING SETS ((se_regional), (se_id))
UNION ALL
SELECT 'feeder', id, 0, 0, 1, devices, coalesce(num_clientes, 0) FROM lines
"""

TOPOLOGY_MISMATCHES = f"""
WITH records AS (
    SELECT 'event' AS kind, evento_id AS record_id, equipamento_id AS asset, {FEEDER_KEY_COLUMNS}, fonte_sistema
    FROM ({select_latest_records("grid_events", "evento_id")})
    UNION ALL
    SELECT 'reading', leitura_id, medidor_id, {FEEDER_KEY_COLUMNS}, fonte_sistema
    FROM ({select_latest_records("meter_readings", "leitura_id")})),
assets AS (
    SELECT 'event' AS kind, id AS asset, alimentador_id AS home FROM equipment
    UNION ALL SELECT 'reading', medidor_id, alimentador_id FROM meters),
checked AS (
    SELECT kind, record_id,
           unnest([
               if(se_id IS NULL, 'unknown_substation', NULL),
               if(id IS NULL, 'unknown_feeder', NULL),
               if(home IS NULL, 'unknown_asset', NULL),
               if(home IS NOT NULL AND home IS DISTINCT FROM alimentador_id, 'wrong_feeder', NULL),
               if(se_id IS NOT NULL AND (regional IS DISTINCT FROM se_regional
                                         OR municipio IS DISTINCT FROM se_municipio),
                  'wrong_place', NULL)]) AS problem,
           alimentador_id, fonte_sistema
    FROM records LEFT JOIN assets USING (kind, asset)
    LEFT JOIN substations ON se_id = subestacao_id LEFT JOIN feeders ON id = alimentador_id)
FROM checked WHERE problem IS NOT NULL
"""

_EVENT_CLASSES = (
    "tipo_evento",
    "classe_aneel",
    "faixa_criticidade",
    "is_evento_climatico",
    "periodo_dia",
)

CURATED_VALUE_COUNTS = f"""
WITH curated AS ({CURATED_EVENTS}), outages AS (FROM curated WHERE {IS_OUTAGE}),
readings AS ({CURATED_READINGS})
{select_value_counts("curated", "'events' AS subject", *_EVENT_CLASSES)}
UNION ALL {select_value_counts("outages", "'outages'", "classe_aneel")}
UNION ALL
{select_value_counts("readings", "'readings'", "classe_tensao_aneel", "faixa_anomalia", "nivel_suspeita")}
"""

REGION_STATUS_COUNTS = f"""
{select_value_counts(f"({MONTHLY_CONTINUITY})", "regional", "semaforo_dec")}
UNION ALL {select_value_counts(f"({FEEDER_HEALTH})", "regional", "classificacao_saude")}
UNION ALL {select_value_counts(f"({FEEDER_LOSSES})", "regional", "nivel_risco_perda")}
"""

FEEDER_LEADERBOARDS = f"""
WITH reliability AS ({FEEDER_RELIABILITY}),
entries AS (
    SELECT 'customers' AS board, alimentador_id, customers::DOUBLE AS figure FROM ({CUSTOMER_BASE})
    UNION ALL SELECT 'faults', alimentador_id, total_falhas FROM reliability
    UNION ALL SELECT DISTINCT 'mtbf', alimentador_id, mtbf_horas FROM reliability
              WHERE pares_falha > 0
    UNION ALL SELECT 'fraud', alimentador_id, receita_perdida_fraude_rs FROM ({FEEDER_LOSSES})
    UNION ALL SELECT 'unsupplied', alimentador_id, kwh FROM ({ENERGY_NOT_SUPPLIED}))
SELECT board,
       (row_number() OVER (PARTITION BY board
            ORDER BY if(board = 'mtbf', figure, -figure), alimentador_id))::INTEGER AS ranking,
       alimentador_id, figure
FROM entries WHERE alimentador_id IS NOT NULL QUALIFY ranking <= 5
"""
