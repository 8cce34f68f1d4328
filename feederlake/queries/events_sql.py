"""The results of `queries.events` in DuckDB SQL."""

from feederlake.queries.common_sql import (
    IS_OUTAGE,
    count_where,
    day_period,
    half_up,
    iso_time,
    mean,
    newest,
    ranked,
    whole_seconds,
)

KEPT_EVENTS = f"""
SELECT *, {iso_time("timestamp_evento")} AS ts_evento FROM ({newest("grid_events", "evento_id")})
"""

# Reads one row per event from a table `kept`.
PAIRS_OF_KEPT = f"""
SELECT s.evento_id, s.alimentador_id, s.ts_evento AS ts_inicio, e.evento_id AS id_fim,
       e.ts_evento AS ts_fim,
       {half_up(f"({whole_seconds('ts_fim')} - {whole_seconds('ts_inicio')}) / 60", 1)}
           AS duracao_real_min,
       coalesce(duracao_real_min, s.duracao_estimada_min) AS duracao_interrupcao_min
FROM (FROM kept WHERE tipo_evento = 'INTERRUPCAO_INICIO') s
LEFT JOIN (FROM kept WHERE tipo_evento = 'INTERRUPCAO_FIM') e
  ON e.alimentador_id = s.alimentador_id AND s.evento_id IS NOT NULL AND e.ts_evento >= s.ts_evento
 AND {whole_seconds("e.ts_evento")} <= {whole_seconds("s.ts_evento")} + 21600
QUALIFY row_number() OVER (PARTITION BY s.evento_id
                           ORDER BY e.ts_evento, e.evento_id NULLS FIRST) = 1
"""

OUTAGE_PAIRS = f"WITH kept AS ({KEPT_EVENTS}) {PAIRS_OF_KEPT}"

_POINTS = f"""
CASE severidade WHEN 'CRITICO' THEN 40 WHEN 'ALTO' THEN 30 WHEN 'MEDIO' THEN 15 ELSE 5 END
+ least(30, {half_up("clientes_afetados / 10000 * 30", 1)})
+ least(20, {half_up("duracao_estimada_min / 240 * 20", 1)})
+ least(10, {half_up("se_idade_anos / 40 * 10", 1)})
"""

CURATED_EVENTS = f"""
WITH kept AS ({KEPT_EVENTS})
SELECT kept.* EXCLUDE (ts_evento), se_capacidade_mva, se_tensao_kv,
       2026 - se_ano_instalacao AS se_idade_anos, se_latitude, se_longitude, ts_evento,
       {iso_time("timestamp_ingestao")} AS ts_ingestao,
       coalesce(duracao_real_min, duracao_estimada_min) AS duracao_interrupcao_min,
       precipitacao_mm > 5 OR velocidade_vento_kmh > 60 AS is_evento_climatico,
       CASE WHEN tipo_evento = 'MANOBRA_PLANEJADA' THEN 'PLANEJADA'
            WHEN tipo_evento = 'MANOBRA_EMERGENCIAL' THEN 'EMERGENCIAL'
            WHEN {IS_OUTAGE} THEN if(is_evento_climatico, 'CASO_FORTUITO', 'NAO_PLANEJADA')
            ELSE 'INFORMATIVO' END AS classe_aneel,
       {half_up(_POINTS, 1)} AS score_criticidade,
       CASE WHEN score_criticidade >= 70 THEN 'CRITICO' WHEN score_criticidade >= 40 THEN 'ALTO'
            WHEN score_criticidade >= 20 THEN 'MEDIO' ELSE 'BAIXO' END AS faixa_criticidade,
       hour(ts_evento)::INTEGER AS hora_evento, dayofweek(ts_evento)::INTEGER + 1 AS dia_semana,
       {day_period("ts_evento")} AS periodo_dia, _ingest_timestamp AS silver_processado_em,
       '1.0.0' AS versao_silver
FROM kept
LEFT JOIN substations ON se_id = subestacao_id
LEFT JOIN ({PAIRS_OF_KEPT}) pairs ON pairs.evento_id = kept.evento_id
"""

OUTAGE_INCIDENTS = f"""
WITH RECURSIVE outages AS MATERIALIZED (
    SELECT evento_id, ts_evento, e.alimentador_id, floor(latitude * 20) AS north,
           floor(longitude * 20) AS east
    FROM ({KEPT_EVENTS}) e JOIN equipment ON id = equipamento_id
    WHERE {IS_OUTAGE} AND evento_id IS NOT NULL AND ts_evento IS NOT NULL
      AND latitude + longitude IS NOT NULL),
links AS MATERIALIZED (
    SELECT a.evento_id AS one, b.evento_id AS other
    FROM outages a JOIN outages b
      ON b.ts_evento BETWEEN a.ts_evento - INTERVAL 30 MINUTE AND a.ts_evento + INTERVAL 30 MINUTE
    WHERE abs(a.north - b.north) <= 1 AND abs(a.east - b.east) <= 1),
reach AS (
    SELECT one, other FROM links
    UNION SELECT reach.one, links.other FROM reach JOIN links ON links.one = reach.other)
SELECT one AS evento_id, min(other) AS incident_id, min(ts_evento) AS incident_start,
       count(*) AS incident_outages, count(DISTINCT alimentador_id) AS incident_feeders
FROM reach JOIN outages ON outages.evento_id = other GROUP BY one
"""

CRITICALITY_BY_REGION = f"""
SELECT regional, avg(score_criticidade) AS score_medio, count(*) AS total_eventos,
       sum(clientes_afetados)::BIGINT AS clientes_afetados
FROM ({CURATED_EVENTS}) GROUP BY regional
"""

EVENT_MATRIX = ranked(
    f"""SELECT regional, classe_aneel, faixa_criticidade, count(*) AS total,
               sum(clientes_afetados)::BIGINT AS clientes_afetados,
               {mean("score_criticidade", 1)} AS score_medio,
               {count_where("is_evento_climatico")} AS eventos_climaticos
        FROM ({CURATED_EVENTS}) GROUP BY ALL""",
    first="clientes_afetados DESC NULLS LAST",
    ties="regional, classe_aneel, faixa_criticidade",
    limit=20,
)

TOP_OUTAGE_FEEDERS = ranked(
    f"""SELECT alimentador_id, regional, municipio, count(*) AS total_eventos,
               sum(clientes_afetados)::BIGINT AS total_clientes_afetados,
               avg(score_criticidade) AS score_medio
        FROM ({CURATED_EVENTS}) WHERE {IS_OUTAGE} GROUP BY ALL""",
    first="total_clientes_afetados DESC NULLS LAST",
    ties="alimentador_id, regional, municipio",
    limit=5,
)
