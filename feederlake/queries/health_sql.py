"""The results of `queries.health` in DuckDB SQL."""

from feederlake.queries.common_sql import (
    PLACE,
    count_where,
    half_up,
    mean,
    ranked,
    ratio,
    whole_seconds,
)
from feederlake.queries.events_sql import CURATED_EVENTS, KEPT_EVENTS

_FAILURES = f"""
FROM ({CURATED_EVENTS})
WHERE tipo_evento IN ('FALHA_EQUIPAMENTO', 'INTERRUPCAO_INICIO', 'RELIGAMENTO_AUTOMATICO',
                      'ALARME_SOBRECARGA', 'ALARME_TEMPERATURA')
"""


def _reliability(failures: str, row_key: str, series_key: str) -> str:
    seconds = whole_seconds("ts_evento")
    return f"""
    WITH failures AS ({failures}),
    gaps AS (
        SELECT {series_key}, count(gap) AS pairs,
               {ratio("sum(gap)", "count(gap) * 3600", 2)} AS mean_hours
        FROM (SELECT *, {seconds} - lag({seconds})
                            OVER (PARTITION BY {series_key} ORDER BY ts_evento) AS gap
              FROM failures WHERE tipo_evento = 'FALHA_EQUIPAMENTO' AND ts_evento IS NOT NULL)
        GROUP BY ALL),
    totals AS (
        SELECT {row_key}, count(*) AS total_falhas,
               {count_where("tipo_evento = 'FALHA_EQUIPAMENTO'")} AS falhas_equipamento,
               {count_where("tipo_evento = 'RELIGAMENTO_AUTOMATICO'")} AS religamentos,
               {count_where("tipo_evento = 'ALARME_SOBRECARGA'")} AS alarmes_sobrecarga,
               {count_where("tipo_evento = 'ALARME_TEMPERATURA'")} AS alarmes_temperatura,
               sum(clientes_afetados)::BIGINT AS total_clientes_afetados,
               avg(clientes_afetados) AS media_clientes_por_evento,
               {mean("duracao_interrupcao_min")} AS mttr_min,
               max(duracao_interrupcao_min) AS duracao_max_min,
               avg(score_criticidade) AS score_criticidade_medio,
               {count_where("is_evento_climatico")} AS falhas_climaticas,
               {count_where("NOT is_evento_climatico")} AS falhas_tecnicas,
               {count_where("severidade = 'CRITICO'")} AS eventos_criticos,
               {count_where("severidade = 'ALTO'")} AS eventos_altos
        FROM failures GROUP BY ALL)
    SELECT totals.*, coalesce(pairs, 0) AS pares_falha, coalesce(mean_hours, 0) AS mtbf_horas
    FROM totals LEFT JOIN gaps USING ({series_key})"""


def _indexed(reliability: str) -> str:
    parts = (
        "score_frequencia + score_mttr + score_criticos + score_mtbf + score_impacto"
    )
    return f"""
    SELECT *, {half_up("greatest(0, 30 - total_falhas / 50 * 30)", 1)} AS score_frequencia,
           {half_up("greatest(0, 25 - mttr_min / 240 * 25)", 1)} AS score_mttr,
           {half_up("greatest(0, 20 - eventos_criticos / 20 * 20)", 1)} AS score_criticos,
           {half_up("least(15, mtbf_horas / 24 * 15)", 1)} AS score_mtbf,
           {half_up("greatest(0, 10 - total_clientes_afetados / 50000 * 10)", 1)} AS score_impacto,
           {half_up(parts, 1)} AS indice_saude,
           if(indice_saude <= 30, 'CRITICO', if(indice_saude <= 60, 'ATENCAO', 'NORMAL'))
               AS classificacao_saude
    FROM ({reliability})"""


FEEDER_RELIABILITY = _reliability(
    _FAILURES, f"{PLACE}, se_capacidade_mva, se_idade_anos", "alimentador_id"
)

FEEDER_HEALTH = f"""
SELECT {PLACE}, se_capacidade_mva, se_idade_anos, total_falhas, falhas_equipamento, religamentos,
       alarmes_sobrecarga, alarmes_temperatura, total_clientes_afetados, media_clientes_por_evento,
       mttr_min, duracao_max_min, mtbf_horas, score_criticidade_medio, falhas_climaticas,
       falhas_tecnicas, eventos_criticos, eventos_altos, score_frequencia, score_mttr,
       score_criticos, score_mtbf, score_impacto, indice_saude, classificacao_saude,
       CASE classificacao_saude
           WHEN 'CRITICO' THEN 'Inspeção e substituição de equipamentos urgente'
           WHEN 'ATENCAO' THEN 'Agendar manutenção preventiva nos próximos 30 dias'
           ELSE 'Monitoramento padrão — sem ação imediata' END AS acao_recomendada,
       CASE classificacao_saude WHEN 'CRITICO' THEN 7 WHEN 'ATENCAO' THEN 30 ELSE 90 END
           AS prazo_intervencao_dias,
       '1.0.0' AS versao_gold
FROM ({_indexed(FEEDER_RELIABILITY)})
"""

_FAILURES_BY_MONDAY = f"""
FROM (SELECT *, ts_evento::DATE + unnest(range(1, 29))::INTEGER AS as_of FROM ({_FAILURES}))
WHERE alimentador_id IS NOT NULL AND dayname(as_of) = 'Monday'
"""
_WEEK = "alimentador_id, as_of"

ROLLING_FEEDER_HEALTH = f"""
WITH weeks AS ({_indexed(_reliability(_FAILURES_BY_MONDAY, _WEEK, _WEEK))})
SELECT w.alimentador_id, w.as_of, w.total_falhas, w.mttr_min, w.mtbf_horas, w.indice_saude,
       w.classificacao_saude, {half_up("w.indice_saude - earlier.indice_saude", 1)} AS index_change
FROM weeks w LEFT JOIN weeks earlier
  ON earlier.alimentador_id = w.alimentador_id AND earlier.as_of = w.as_of - 7
"""

EQUIPMENT_FAILURE_RATES = f"""
SELECT tipo, lower(trim(fabricante, ' ')) AS maker,
       (floor(ano_fabricacao / 10) * 10)::INTEGER AS made_from, count(DISTINCT id) AS devices,
       count(DISTINCT equipamento_id) AS failed_devices, count(equipamento_id) AS faults,
       faults / devices AS faults_per_device,
       coalesce(sum(clientes_afetados), 0)::BIGINT AS customers_affected
FROM equipment LEFT JOIN ({KEPT_EVENTS})
  ON equipamento_id = id AND tipo_evento = 'FALHA_EQUIPAMENTO'
GROUP BY tipo, maker, made_from
"""

HEALTH_BY_REGION = f"""
SELECT regional, {mean("indice_saude", 1)} AS indice_medio, count(*) AS alimentadores,
       {count_where("classificacao_saude = 'CRITICO'")} AS criticos,
       {count_where("classificacao_saude = 'ATENCAO'")} AS atencao,
       {count_where("classificacao_saude = 'NORMAL'")} AS normais,
       {mean("mttr_min", 1)} AS mttr_medio_min, {mean("mtbf_horas", 1)} AS mtbf_medio_horas
FROM ({FEEDER_HEALTH}) GROUP BY regional
"""

HEALTH_BY_AGE = f"""
SELECT if(se_idade_anos <= 15, '0-15 anos', if(se_idade_anos <= 30, '16-30 anos', '31+ anos'))
           AS faixa_idade,
       {mean("indice_saude", 1)} AS saude_media, {mean("total_falhas", 1)} AS falhas_media,
       count(*) AS alimentadores
FROM ({FEEDER_HEALTH}) GROUP BY faixa_idade
"""

HEALTH_MATRIX = f"""
SELECT regional, classificacao_saude, count(*) AS alimentadores,
       {mean("indice_saude", 1)} AS indice_medio, {mean("total_falhas", 1)} AS falhas_medio,
       {mean("mttr_min", 0)} AS mttr_medio_min,
       sum(total_clientes_afetados)::BIGINT AS clientes_afetados_total
FROM ({FEEDER_HEALTH}) GROUP BY ALL
"""

CRITICAL_FEEDERS = ranked(
    f"""SELECT {PLACE}, indice_saude, total_falhas, mttr_min, mtbf_horas, eventos_criticos,
               acao_recomendada, prazo_intervencao_dias
        FROM ({FEEDER_HEALTH}) WHERE classificacao_saude = 'CRITICO'""",
    first="indice_saude",
    ties=PLACE,
    limit=10,
)
