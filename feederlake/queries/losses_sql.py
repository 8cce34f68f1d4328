"""The results of `queries.losses` in DuckDB SQL."""

from feederlake.queries.common_sql import (
    IS_OUTAGE,
    PLACE,
    count_where,
    decimal,
    half_up,
    ranked,
    ratio,
)
from feederlake.queries.events_sql import CURATED_EVENTS
from feederlake.queries.health_sql import FEEDER_HEALTH
from feederlake.queries.readings_sql import CURATED_READINGS, SCORED_READINGS, TARIFF


def _total(column: str) -> str:
    return f"round(sum({decimal(column)}), 2)::DOUBLE"


_CUSTOMER_MINUTES = (
    f"coalesce(sum(clientes_afetados * {decimal('duracao_interrupcao_min')}), 0)"
)
_SUSPECT_KWH = f"if(is_suspeita_fraude, {decimal('delta_kwh_ajustado')}, 0)"

ENERGY_NOT_SUPPLIED = f"""
SELECT alimentador_id, count(*) AS outages, sum(clientes_afetados)::BIGINT AS affected,
       avg(duracao_interrupcao_min) AS mean_minutes, {ratio(_CUSTOMER_MINUTES, "120", 2)} AS kwh,
       {ratio(f"{_CUSTOMER_MINUTES} * 0.65", "120", 2)} AS revenue
FROM ({CURATED_EVENTS}) WHERE {IS_OUTAGE} GROUP BY alimentador_id
"""

FEEDER_LOSSES = f"""
WITH fraud AS (
    SELECT {PLACE}, count(*) AS total_leituras,
           count(medidor_id) FILTER (is_suspeita_fraude) AS leituras_suspeitas,
           {ratio("leituras_suspeitas * 100", "total_leituras", 1)} AS pct_suspeitas,
           {_total("delta_kwh_ajustado")} AS kwh_total_reportado,
           round(sum({_SUSPECT_KWH} * 1.5), 2)::DOUBLE AS kwh_estimado_desviado,
           round(sum({_SUSPECT_KWH} * 0.5 * {TARIFF}), 2)::DOUBLE AS receita_perdida_fraude_rs,
           avg(score_fraude) AS score_fraude_medio
    FROM ({CURATED_READINGS}) GROUP BY {PLACE})
SELECT fraud.*, coalesce(outages, 0) AS num_interrupcoes,
       coalesce(affected, 0) AS soma_clientes_afetados, mean_minutes AS duracao_media_min,
       coalesce(kwh, 0) AS enf_kwh, coalesce(revenue, 0) AS enf_receita_perdida_rs,
       {half_up("receita_perdida_fraude_rs + enf_receita_perdida_rs", 2)}
           AS total_perda_estimada_rs,
       CASE WHEN total_perda_estimada_rs >= 50000 THEN 'CRITICO'
            WHEN total_perda_estimada_rs >= 10000 THEN 'ALTO'
            WHEN total_perda_estimada_rs >= 1000 THEN 'MEDIO' ELSE 'BAIXO' END AS nivel_risco_perda,
       '1.0.0' AS versao_gold
FROM fraud LEFT JOIN ({ENERGY_NOT_SUPPLIED}) USING (alimentador_id)
"""

FRAUD_LOSSES_AT_DATED_TARIFFS = f"""
WITH priced AS (
    SELECT *, (SELECT arg_max(tarifa_rs_kwh, vigente_desde) FROM tariffs t
               WHERE t.tipo_medidor = r.tipo_medidor
                 AND vigente_desde <= r.ts_leitura::DATE) AS price
    FROM ({CURATED_READINGS}) r WHERE is_suspeita_fraude)
SELECT alimentador_id, year(ts_leitura)::INTEGER AS ano, month(ts_leitura)::INTEGER AS mes,
       count(*) AS suspect_readings, {count_where("price IS NULL")} AS fallback_readings,
       sum(delta_kwh_ajustado * 1.5) AS kwh_estimado_desviado,
       sum(delta_kwh_ajustado * 0.5 * coalesce(price, 0.65)) AS receita_perdida_fraude_rs
FROM priced GROUP BY ALL
"""

UNSUPPLIED_ENERGY_FROM_DEMAND = f"""
WITH demand AS (
    SELECT alimentador_id, hora_leitura AS hora_evento, avg(kw_demanda) AS kw
    FROM ({CURATED_READINGS}) GROUP BY ALL)
SELECT alimentador_id, count(*) AS outages, count(kw) AS measured_outages,
       coalesce(sum(clientes_afetados * duracao_interrupcao_min / 60 * coalesce(kw, 0.5)), 0)
           AS measured_kwh,
       coalesce(sum(clientes_afetados * duracao_interrupcao_min / 60 * 0.5), 0) AS flat_kwh,
       measured_kwh * 0.65 AS lost_revenue
FROM ({CURATED_EVENTS}) LEFT JOIN demand USING (alimentador_id, hora_evento)
WHERE {IS_OUTAGE} AND alimentador_id IS NOT NULL GROUP BY alimentador_id
"""

LOSSES_BY_REGION = f"""
SELECT regional, {_total("receita_perdida_fraude_rs")} AS perda_fraude_rs,
       {_total("enf_receita_perdida_rs")} AS perda_enf_rs,
       {_total("total_perda_estimada_rs")} AS perda_total_rs,
       {_total("kwh_total_reportado")} AS kwh_total, {_total("enf_kwh")} AS enf_total_kwh,
       count(*) AS alimentadores
FROM ({FEEDER_LOSSES}) GROUP BY regional
"""

LOSSES_SUMMARY = f"""
SELECT {_total("total_perda_estimada_rs")} AS perda_total_rs,
       {_total("receita_perdida_fraude_rs")} AS fraude_rs,
       {_total("enf_receita_perdida_rs")} AS enf_rs, {_total("enf_kwh")} AS enf_total_kwh,
       {_total("kwh_estimado_desviado")} AS kwh_desviado, count(*) AS alimentadores_analisados,
       {count_where("nivel_risco_perda = 'CRITICO'")} AS risco_critico,
       {count_where("nivel_risco_perda = 'ALTO'")} AS risco_alto
FROM ({FEEDER_LOSSES})
"""

TOP_LOSSES = ranked(
    f"""SELECT {PLACE}, leituras_suspeitas, pct_suspeitas, kwh_estimado_desviado,
               receita_perdida_fraude_rs, enf_kwh, enf_receita_perdida_rs, total_perda_estimada_rs,
               nivel_risco_perda
        FROM ({FEEDER_LOSSES})""",
    first="total_perda_estimada_rs DESC",
    ties=PLACE,
    limit=10,
)

_AT_RISK = ranked(
    f"FROM ({FEEDER_LOSSES}) WHERE nivel_risco_perda IN ('CRITICO', 'ALTO')",
    first="total_perda_estimada_rs DESC",
    ties=PLACE,
    limit=15,
)

LOSSES_VS_HEALTH = f"""
WITH health AS (
    SELECT DISTINCT ON (alimentador_id) alimentador_id, indice_saude, classificacao_saude
    FROM ({FEEDER_HEALTH}) ORDER BY total_falhas DESC, indice_saude)
SELECT ranking, {PLACE}, nivel_risco_perda,
       {half_up("total_perda_estimada_rs", 0)} AS perda_total_rs,
       {half_up("receita_perdida_fraude_rs", 0)} AS perda_fraude_rs,
       {half_up("enf_receita_perdida_rs", 0)} AS perda_enf_rs, pct_suspeitas AS pct_fraude,
       indice_saude, classificacao_saude
FROM ({_AT_RISK}) LEFT JOIN health USING (alimentador_id) ORDER BY ranking
"""

ENERGY_BALANCE = f"""
WITH fed AS (
    SELECT alimentador_id, epoch_us(ts_medicao) // 900000000 AS slot, sum(kwh_injetado) AS kwh
    FROM (FROM feeder_head_energy
          QUALIFY medicao_id = max(medicao_id) OVER (PARTITION BY ponto_id, ts_medicao))
    WHERE alimentador_id IS NOT NULL AND kwh_injetado >= 0 GROUP BY ALL),
metered AS (
    SELECT fed.alimentador_id, count(DISTINCT medidor_id) AS meters,
           sum(greatest(0, CASE WHEN fonte_sistema = 'MEDICAO-INTERVALO' THEN kwh_ativo
                                WHEN kwh_ativo_anterior >= 0 THEN delta_kwh END)) AS used,
           sum(delta_kwh_ajustado * 1.5) FILTER (is_suspeita_fraude) AS diverted
    FROM ({SCORED_READINGS}) r JOIN fed
      ON fed.alimentador_id = r.alimentador_id AND slot = epoch_us(ts_leitura) // 900000000
    WHERE medidor_id IS NOT NULL GROUP BY ALL)
SELECT alimentador_id, slots, coalesce(meters, 0) AS meters, injected_kwh,
       coalesce(used, 0) AS metered_kwh, injected_kwh - metered_kwh AS loss_kwh,
       loss_kwh / nullif(injected_kwh, 0) * 100 AS loss_pct,
       coalesce(diverted, 0) AS estimated_loss_kwh
FROM (SELECT alimentador_id, count(*) AS slots, sum(kwh) AS injected_kwh FROM fed GROUP BY ALL)
LEFT JOIN metered USING (alimentador_id)
"""
