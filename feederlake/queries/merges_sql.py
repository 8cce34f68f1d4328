"""DuckDB SQL equivalents of `queries.merges`, each a full rebuild over existing and new rows."""

from feederlake.queries.common_sql import FEEDER_KEY_COLUMNS, null_safe_join_condition
from feederlake.queries.continuity_sql import MONTHLY_CONTINUITY
from feederlake.queries.events_sql import CURATED_EVENTS
from feederlake.queries.health_sql import FEEDER_HEALTH
from feederlake.queries.losses_sql import FEEDER_LOSSES
from feederlake.queries.readings_sql import CURATED_READINGS
from feederlake.queries.runs_sql import EVENT_LOAD, READING_LOAD


def _join_before_and_after(
    table_sql: str, join_key: str, join_type: str = "LEFT"
) -> str:
    """Join the table rebuilt with the new loads (`n`) to the table without them (`o`)."""
    return f"""
    (WITH all_events AS MATERIALIZED (FROM grid_events UNION ALL BY NAME {EVENT_LOAD}),
          all_readings AS MATERIALIZED (FROM meter_readings UNION ALL BY NAME {READING_LOAD})
     FROM (WITH grid_events AS (FROM all_events), meter_readings AS (FROM all_readings)
           SELECT *, true AS is_stored FROM ({table_sql}))) n
    {join_type} JOIN (SELECT *, true AS was_stored FROM ({table_sql})) o ON {null_safe_join_condition("n", "o", join_key)}"""


def _join_loaded_keys(load_sql: str, join_key: str) -> str:
    return f"""LEFT JOIN (SELECT DISTINCT {join_key}, true AS loaded FROM ({load_sql})) l
               ON {null_safe_join_condition("n", "l", join_key)}"""


def _select_reclassified_feeders(
    table_name: str, table_sql: str, metric_column: str, class_column: str
) -> str:
    return f"""
    SELECT '{table_name}' AS table_name, n.alimentador_id, n.subestacao_id, n.regional, n.municipio,
           n.{metric_column} AS figure, n.{class_column} AS band, o.{metric_column} AS previous_figure,
           o.{class_column} AS previous_band
    FROM {_join_before_and_after(table_sql, FEEDER_KEY_COLUMNS)}"""


def _select_refresh_totals(
    table_name: str, table_sql: str, join_key: str, control_column: str
) -> str:
    return f"""
    SELECT '{table_name}' AS table_name, count(is_stored) AS row_count,
           coalesce(sum(n.{control_column}), 0)::DOUBLE AS control_total,
           count(was_stored) AS previous_row_count,
           coalesce(sum(o.{control_column}), 0)::DOUBLE AS previous_control_total,
           count(*) - count(was_stored) AS inserted_rows,
           count(*) - count(is_stored) AS deleted_rows
    FROM {_join_before_and_after(table_sql, join_key, "FULL")}"""


MERGED_EVENTS = f"""
SELECT n.evento_id,
       CASE WHEN was_stored IS NULL THEN 'inserted' WHEN loaded THEN 'replaced'
            WHEN n.duracao_interrupcao_min IS DISTINCT FROM o.duracao_interrupcao_min
                THEN 'recomputed'
            ELSE 'kept' END AS outcome,
       n.tipo_evento, n.status, n.alimentador_id, n.regional, n.clientes_afetados, n.ts_evento,
       n.duracao_interrupcao_min, n.classe_aneel, n.score_criticidade, n._ano, n._mes
FROM {_join_before_and_after(CURATED_EVENTS, "evento_id")} {_join_loaded_keys(EVENT_LOAD, "evento_id")}
"""

MERGED_READINGS = f"""
SELECT n.leitura_id,
       CASE WHEN was_stored IS NULL THEN 'inserted' WHEN loaded THEN 'replaced'
            ELSE 'existing' END AS outcome,
       n.medidor_id, n.alimentador_id, n.ts_leitura, n.kwh_ativo, n.intervalo_real_min, n.delta_kwh,
       n.score_anomalia, n.score_fraude, n.nivel_suspeita
FROM {_join_before_and_after(CURATED_READINGS, "leitura_id")} {_join_loaded_keys(READING_LOAD, "leitura_id")}
"""

RESTATED_CONTINUITY = f"""
SELECT n.alimentador_id, n.subestacao_id, n.regional, n.municipio, n.ano, n.mes, n.num_interrupcoes,
       n.total_clientes_conjunto, n.dec_horas, n.fec_vezes, n.semaforo_dec, n.violacao_alguma,
       was_stored IS NULL AS is_new, o.dec_horas AS previous_dec_horas,
       o.fec_vezes AS previous_fec_vezes
FROM {_join_before_and_after(MONTHLY_CONTINUITY, f"{FEEDER_KEY_COLUMNS}, ano, mes")}
"""

_HEALTH_TABLE_SPEC = (
    "saude_ativo_alimentador",
    FEEDER_HEALTH,
    "indice_saude",
    "classificacao_saude",
)
_LOSSES_TABLE_SPEC = (
    "perdas_comerciais_regional",
    FEEDER_LOSSES,
    "total_perda_estimada_rs",
    "nivel_risco_perda",
)

RECLASSIFIED_FEEDERS = f"{_select_reclassified_feeders(*_HEALTH_TABLE_SPEC)} UNION ALL {_select_reclassified_feeders(*_LOSSES_TABLE_SPEC)}"

REFRESH_TOTALS = " UNION ALL ".join(
    [
        _select_refresh_totals(
            "eventos_rede_enriquecido", CURATED_EVENTS, "evento_id", "score_criticidade"
        ),
        _select_refresh_totals(
            "leituras_medidor_norm", CURATED_READINGS, "leitura_id", "score_fraude"
        ),
        _select_refresh_totals(
            "kpi_dec_fec_mensal",
            MONTHLY_CONTINUITY,
            f"{FEEDER_KEY_COLUMNS}, ano, mes",
            "dec_horas",
        ),
        _select_refresh_totals(
            "saude_ativo_alimentador", FEEDER_HEALTH, FEEDER_KEY_COLUMNS, "indice_saude"
        ),
        _select_refresh_totals(
            "perdas_comerciais_regional",
            FEEDER_LOSSES,
            FEEDER_KEY_COLUMNS,
            "total_perda_estimada_rs",
        ),
    ]
)
