"""The results of `queries.continuity` in DuckDB SQL."""

from feederlake.queries.common_sql import (
    IS_OUTAGE,
    PLACE,
    count_where,
    decimal,
    half_up,
    mean,
    newest,
    ranked,
    ratio,
)
from feederlake.queries.events_sql import CURATED_EVENTS, KEPT_EVENTS, OUTAGE_PAIRS

_OUTAGES = f"""
SELECT *, year(ts_evento)::INTEGER AS ano, month(ts_evento)::INTEGER AS mes,
       {half_up("duracao_interrupcao_min / 60", 4)} AS horas,
       clientes_afetados * {decimal("horas")} AS customer_hours
FROM ({CURATED_EVENTS}) WHERE {IS_OUTAGE}
"""

CUSTOMER_BASE = f"""
SELECT alimentador_id, count(DISTINCT cliente_id) AS customers
FROM ({newest("meter_readings", "leitura_id")}) GROUP BY alimentador_id
"""

MONTHLY_CONTINUITY = f"""
WITH months AS (
    SELECT {PLACE}, ano, mes,
           CASE WHEN regexp_matches(alimentador_id, 'AL0[123]$') THEN 'URBANA'
                WHEN regexp_matches(alimentador_id, 'AL0[45]$') THEN 'SUBURBANA'
                ELSE 'RURAL' END AS tipo_area,
           count(*) AS num_interrupcoes, avg(horas) AS duracao_media_horas,
           max(horas) AS duracao_max_horas,
           {count_where("is_evento_climatico")} AS interrupcoes_climaticas,
           avg(score_criticidade) AS score_criticidade_medio,
           coalesce(customers, 1000) AS total_clientes_conjunto,
           sum(customer_hours) AS lost_hours, sum(clientes_afetados) AS affected
    FROM ({_OUTAGES}) LEFT JOIN ({CUSTOMER_BASE}) USING (alimentador_id) GROUP BY ALL)
SELECT * EXCLUDE (lost_hours, affected),
       {ratio("lost_hours", "total_clientes_conjunto", 4)} AS dec_horas,
       {half_up("dec_horas * 60", 2)} AS dec_minutos,
       {ratio("affected", "total_clientes_conjunto", 4)} AS fec_vezes,
       CASE tipo_area WHEN 'URBANA' THEN 8 WHEN 'SUBURBANA' THEN 12 ELSE 16 END::DOUBLE
           AS limite_dec_horas,
       CASE tipo_area WHEN 'URBANA' THEN 6 WHEN 'SUBURBANA' THEN 9 ELSE 10 END::DOUBLE
           AS limite_fec_vezes,
       {half_up("dec_horas / limite_dec_horas * 100", 1)} AS pct_limite_dec,
       {half_up("fec_vezes / limite_fec_vezes * 100", 1)} AS pct_limite_fec,
       dec_horas > limite_dec_horas AS violacao_dec, fec_vezes > limite_fec_vezes AS violacao_fec,
       violacao_dec OR violacao_fec AS violacao_alguma,
       if(pct_limite_dec >= 100, 'VERMELHO', if(pct_limite_dec >= 80, 'AMARELO', 'VERDE'))
           AS semaforo_dec,
       if(pct_limite_fec >= 100, 'VERMELHO', if(pct_limite_fec >= 80, 'AMARELO', 'VERDE'))
           AS semaforo_fec,
       '1.0.0' AS versao_gold
FROM months
"""

CONTINUITY_ON_SERVED_CUSTOMERS = f"""
WITH outages AS (FROM ({_OUTAGES}) WHERE ts_evento IS NOT NULL),
calendar AS (
    SELECT id AS alimentador_id, tipo_area, num_clientes,
           unnest((SELECT list(DISTINCT {{'ano': ano, 'mes': mes}}) FROM outages),
                  recursive := true)
    FROM feeders),
rated AS (
    SELECT alimentador_id, ano, mes, tipo_area, num_clientes, count(ts_evento) AS num_interrupcoes,
           {ratio("coalesce(sum(customer_hours), 0)", "greatest(num_clientes, 0)", 4)} AS dec_horas,
           {ratio("coalesce(sum(clientes_afetados), 0)", "greatest(num_clientes, 0)", 4)}
               AS fec_vezes
    FROM calendar LEFT JOIN outages USING (alimentador_id, ano, mes)
    GROUP BY alimentador_id, ano, mes, tipo_area, num_clientes)
SELECT rated.*, limite_dec_horas, limite_fec_vezes, dec_horas > limite_dec_horas AS violacao_dec,
       fec_vezes > limite_fec_vezes AS violacao_fec
FROM rated ASOF LEFT JOIN continuity_limits limits
  ON limits.tipo_area = rated.tipo_area AND rated.ano >= limits.ano
"""

MAJOR_EVENT_DAYS = f"""
WITH days AS (
    SELECT ts_evento::DATE AS day, count(*) AS outages,
           sum(clientes_afetados * {decimal("duracao_interrupcao_min")})::DOUBLE
               AS customer_minutes,
           customer_minutes / (SELECT nullif(sum(num_clientes), 0) FROM feeders) AS dec_minutos
    FROM ({_OUTAGES}) WHERE ts_evento IS NOT NULL GROUP BY day HAVING customer_minutes > 0)
SELECT *, coalesce(dec_minutos > threshold_minutes, false) AS is_major
FROM (SELECT *, (SELECT exp(avg(ln(dec_minutos)) + 2.5 * stddev_samp(ln(dec_minutos))) FROM days)
                    AS threshold_minutes
      FROM days)
"""

CONTINUITY_SUMMARY = f"""
SELECT avg(dec_horas) AS dec_medio_horas, avg(fec_vezes) AS fec_medio_vezes,
       avg(dec_minutos) AS dec_medio_minutos, {count_where("violacao_dec")} AS violacoes_dec,
       {count_where("violacao_fec")} AS violacoes_fec,
       {count_where("violacao_alguma")} AS violacoes_total, count(*) AS total_registros
FROM ({MONTHLY_CONTINUITY})
"""

VIOLATIONS_BY_AREA = f"""
SELECT tipo_area, count(*) AS total, {count_where("violacao_dec")} AS violacoes_dec,
       {count_where("violacao_fec")} AS violacoes_fec, {mean("dec_horas", 3)} AS dec_medio,
       {mean("fec_vezes", 3)} AS fec_medio
FROM ({MONTHLY_CONTINUITY}) GROUP BY tipo_area
"""

CONTINUITY_BY_REGION = f"""
SELECT regional, {mean("dec_horas", 4)} AS dec_medio_horas,
       {mean("fec_vezes", 4)} AS fec_medio_vezes,
       {mean("pct_limite_dec", 1)} AS pct_limite_dec_medio, count(*) AS alimentadores,
       {count_where("violacao_alguma")} AS violacoes
FROM ({MONTHLY_CONTINUITY}) GROUP BY regional
"""

COMPLIANCE_MATRIX = f"""
SELECT regional, tipo_area, semaforo_dec, count(*) AS alimentadores,
       {mean("dec_horas", 3)} AS dec_medio_horas, {mean("fec_vezes", 3)} AS fec_medio_vezes,
       {mean("pct_limite_dec", 1)} AS uso_limite_dec_pct,
       {count_where("violacao_dec")} AS violacoes_dec,
       sum(num_interrupcoes)::BIGINT AS total_interrupcoes,
       sum(interrupcoes_climaticas)::BIGINT AS interrupcoes_climaticas
FROM ({MONTHLY_CONTINUITY}) GROUP BY ALL
"""

DEC_BY_SUBSTATION = f"""
SELECT subestacao_id, regional, sum(dec_horas) AS dec_acumulado
FROM ({MONTHLY_CONTINUITY}) GROUP BY ALL
"""

WORST_DEC = ranked(
    f"""SELECT {PLACE}, ano, mes, tipo_area, dec_horas, dec_minutos, fec_vezes, limite_dec_horas,
               pct_limite_dec, semaforo_dec, violacao_dec, num_interrupcoes
        FROM ({MONTHLY_CONTINUITY})""",
    first="dec_horas DESC NULLS LAST",
    ties=f"{PLACE}, ano, mes",
    limit=10,
)

DEC_VIOLATIONS = f"""
SELECT {PLACE}, ano, mes, dec_horas, limite_dec_horas, pct_limite_dec
FROM ({MONTHLY_CONTINUITY}) WHERE violacao_dec ORDER BY pct_limite_dec DESC
"""

TRACED_OUTAGES = f"""
SELECT o.evento_id, o.alimentador_id, o.subestacao_id, o.regional, o.municipio, ano, mes,
       o._kafka_partition AS source_partition, o._kafka_offset AS source_offset,
       (SELECT count(*) FROM grid_events r WHERE r.evento_id IS NOT DISTINCT FROM o.evento_id)
           AS raw_rows,
       CASE WHEN ts_fim IS NOT NULL THEN 'measured'
            WHEN o.duracao_estimada_min IS NOT NULL THEN 'estimated'
            ELSE 'none' END AS duration_source,
       id_fim, e._kafka_partition AS end_partition, e._kafka_offset AS end_offset,
       o.clientes_afetados * horas / nullif(coalesce(customers, 1000), 0) AS dec_share,
       o.clientes_afetados / nullif(coalesce(customers, 1000), 0) AS fec_share
FROM ({_OUTAGES}) o
LEFT JOIN ({OUTAGE_PAIRS}) p ON p.evento_id = o.evento_id
LEFT JOIN ({KEPT_EVENTS}) e ON e.evento_id IS NOT DISTINCT FROM id_fim AND e.ts_evento = ts_fim
LEFT JOIN ({CUSTOMER_BASE}) b ON b.alimentador_id = o.alimentador_id
"""
