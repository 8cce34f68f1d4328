"""The results of `queries.readings` in DuckDB SQL."""

from feederlake.queries.common_sql import (
    IS_OUTAGE,
    count_where,
    counts_of,
    day_period,
    decimal,
    half_up,
    iso_time,
    mean,
    newest,
    ranked,
    utc,
    whole_seconds,
)
from feederlake.queries.events_sql import CURATED_EVENTS

_METER = (
    "PARTITION BY medidor_id ORDER BY ts_leitura NULLS FIRST, leitura_id NULLS FIRST"
)
_PEERS = "alimentador_id, tipo_medidor"

TARIFF = """CASE tipo_medidor WHEN 'RESIDENCIAL' THEN 0.75 WHEN 'INDUSTRIAL' THEN 0.45
    WHEN 'RURAL' THEN 0.55 WHEN 'PODER_PUBLICO' THEN 0.60 ELSE 0.65 END"""

VOLTAGE_COLUMNS = f"""
CASE tipo_medidor WHEN 'INDUSTRIAL' THEN 380 WHEN 'RURAL' THEN 127 ELSE 220 END::DOUBLE
    AS tensao_nominal_v,
CASE WHEN abs({decimal("tensao_v")} - tensao_nominal_v::INTEGER) * 20 <= tensao_nominal_v::INTEGER
         THEN 'ADEQUADA'
     WHEN abs({decimal("tensao_v")} - tensao_nominal_v::INTEGER) * 10 <= tensao_nominal_v::INTEGER
         THEN 'PRECARIA'
     ELSE 'CRITICA' END AS classe_tensao_aneel,
{half_up("abs(tensao_v - tensao_nominal_v) / tensao_nominal_v * 100", 2)} AS desvio_tensao_pct
"""

_SECONDS = whole_seconds("ts_leitura")

_DIFFERENCED = f"""
SELECT *, lag(kwh_ativo) OVER meter AS kwh_ativo_anterior,
       {half_up(f"({_SECONDS} - lag({_SECONDS}) OVER meter) / 60", 1)} AS intervalo_real_min,
       if(kwh_ativo_anterior IS NULL, kwh_ativo, {half_up("kwh_ativo - kwh_ativo_anterior", 4)})
           AS delta_kwh,
       delta_kwh < 0 AS is_delta_negativo, if(delta_kwh < 0, 0, delta_kwh) AS delta_kwh_ajustado
FROM (SELECT *, {iso_time("timestamp_leitura")} AS ts_leitura
      FROM ({newest("meter_readings", "leitura_id")}))
WINDOW meter AS ({_METER})
"""


def _scored(differenced: str, peers: str) -> str:
    kwh = decimal("delta_kwh_ajustado")
    distance = "abs(delta_kwh_ajustado - media_kwh_alim) / nullif(stddev_kwh_alim, 0)"
    return f"""
    SELECT *, if(stddev_kwh_alim > 0, {half_up(distance, 2)}, 0) AS z_score_consumo,
           if(z_score_consumo >= 3, 100, {half_up("z_score_consumo / 3 * 100", 1)})
               AS score_anomalia,
           CASE WHEN score_anomalia >= 80 THEN 'ALTA' WHEN score_anomalia >= 50 THEN 'MEDIA'
                WHEN score_anomalia >= 20 THEN 'BAIXA' ELSE 'NORMAL' END AS faixa_anomalia,
           if(is_low_use, 40, 0) + if(is_delta_negativo, 30, 0)
               + if(is_possivel_fraude, 20, 0) + if(score_anomalia >= 80, 10, 0) AS score_fraude,
           score_fraude >= 50 AS is_suspeita_fraude
    FROM (SELECT *, avg(delta_kwh_ajustado) OVER peers AS media_kwh_alim,
                 stddev_samp(delta_kwh_ajustado) OVER peers AS stddev_kwh_alim,
                 {kwh} * count({kwh}) OVER peers < sum({kwh}) OVER peers * 0.3 AS is_low_use
          FROM ({differenced}) WINDOW peers AS (PARTITION BY {peers}))"""


SCORED_READINGS = _scored(_DIFFERENCED, _PEERS)

CONSUMPTION_DELTAS = f"""
SELECT leitura_id, medidor_id, ts_leitura, kwh_ativo, kwh_ativo_anterior, intervalo_real_min,
       delta_kwh, is_delta_negativo, delta_kwh_ajustado
FROM ({_DIFFERENCED})
"""

PEER_ANOMALY_SCORES = f"""
SELECT leitura_id, {_PEERS}, delta_kwh_ajustado, media_kwh_alim, stddev_kwh_alim, z_score_consumo,
       score_anomalia, faixa_anomalia
FROM ({SCORED_READINGS})
"""

CURATED_READINGS = f"""
SELECT * EXCLUDE (kwh_ativo_anterior, media_kwh_alim, stddev_kwh_alim, z_score_consumo,
                  is_low_use, score_anomalia, faixa_anomalia, score_fraude, is_suspeita_fraude),
       {VOLTAGE_COLUMNS}, score_anomalia, faixa_anomalia, score_fraude, is_suspeita_fraude,
       CASE WHEN score_fraude >= 70 THEN 'ALTO' WHEN score_fraude >= 50 THEN 'MEDIO'
            WHEN score_fraude >= 20 THEN 'BAIXO' ELSE 'NORMAL' END AS nivel_suspeita,
       hour(ts_leitura)::INTEGER AS hora_leitura, dayofweek(ts_leitura)::INTEGER + 1 AS dia_semana,
       month(ts_leitura)::INTEGER AS mes_leitura, {day_period("ts_leitura")} AS periodo_dia,
       CASE WHEN fator_potencia >= 0.95 THEN 'EXCELENTE' WHEN fator_potencia >= 0.92 THEN 'BOM'
            WHEN fator_potencia >= 0.85 THEN 'REGULAR' ELSE 'RUIM' END AS classe_fp,
       _ingest_timestamp AS silver_processado_em, '1.0.0' AS versao_silver
FROM ({SCORED_READINGS})
"""

CLIPPED_PEER_BASELINES = f"""
WITH RECURSIVE remaining AS (
    SELECT 0 AS pass, {_PEERS}, delta_kwh_ajustado AS kwh
    FROM ({_DIFFERENCED}) WHERE delta_kwh_ajustado IS NOT NULL
    UNION ALL
    SELECT pass + 1, {_PEERS}, kwh FROM remaining WHERE pass < 10
    WINDOW peers AS (PARTITION BY {_PEERS})
    QUALIFY (abs(kwh - avg(kwh) OVER peers) > 3 * nullif(stddev_samp(kwh) OVER peers, 0))
        IS NOT TRUE),
passes AS (
    SELECT {_PEERS}, pass, count(*) AS size, avg(kwh) AS mean, stddev_samp(kwh) AS deviation
    FROM remaining GROUP BY ALL)
SELECT {_PEERS}, max(size) AS readings, min(size) AS kept,
       count(DISTINCT size)::INTEGER - 1 AS rounds, max(mean) FILTER (pass = 10) AS mean_kwh,
       max(deviation) FILTER (pass = 10) AS stddev_kwh
FROM passes GROUP BY ALL
"""

_TRUE_CONSUMPTION = f"""
SELECT *, consumption_kwh < 0 AS is_delta_negativo,
       if(consumption_kwh < 0, 0, consumption_kwh) AS delta_kwh_ajustado
FROM (SELECT leitura_id, medidor_id, {_PEERS}, {day_period("ts_leitura")} AS periodo_dia,
             is_possivel_fraude, is_suspeita_fraude AS was_suspect,
             CASE WHEN fonte_sistema = 'MEDICAO-INTERVALO' THEN kwh_ativo
                  WHEN kwh_ativo_anterior IS NOT NULL THEN delta_kwh END AS consumption_kwh
      FROM ({SCORED_READINGS}))
"""

INTERVAL_AWARE_FRAUD_SCORES = f"""
SELECT leitura_id, medidor_id, consumption_kwh, score_anomalia, score_fraude, is_suspeita_fraude,
       was_suspect
FROM ({_scored(_TRUE_CONSUMPTION, f"{_PEERS}, periodo_dia")})
"""

SUSPECT_METERS = f"""
WITH numbered AS (
    SELECT *, row_number() OVER ({_METER}) AS place
    FROM ({SCORED_READINGS}) WHERE medidor_id IS NOT NULL),
runs AS (
    SELECT *, place - max(if(is_suspeita_fraude, 0, place)) OVER ({_METER}) AS run FROM numbered)
SELECT medidor_id, last(alimentador_id ORDER BY place) AS alimentador_id,
       last(cliente_id ORDER BY place) AS cliente_id, count(*) AS readings,
       {count_where("is_suspeita_fraude")} AS suspect_readings, max(run) AS longest_run,
       max(score_fraude) AS max_score,
       max(ts_leitura) FILTER (is_suspeita_fraude) AS last_suspect_at,
       sum(delta_kwh_ajustado * 0.5 * {TARIFF}) FILTER (is_suspeita_fraude) AS lost_revenue
FROM runs GROUP BY medidor_id HAVING suspect_readings > 0
"""

READING_SIGNAL_RATES = f"""
SELECT count(*) AS readings, {count_where("is_delta_negativo")} AS negative_deltas,
       {count_where("is_suspeita_fraude")} AS suspects,
       negative_deltas / nullif(readings, 0) * 100 AS negative_pct,
       suspects / nullif(readings, 0) * 100 AS suspect_pct
FROM ({SCORED_READINGS})
"""

TOP_FRAUD_FEEDERS = ranked(
    f"""SELECT alimentador_id, regional, municipio, count(*) AS suspeitas,
               {mean("score_fraude", 1)} AS score_medio
        FROM ({SCORED_READINGS}) WHERE is_suspeita_fraude GROUP BY ALL""",
    first="suspeitas DESC",
    ties="alimentador_id, regional, municipio",
    limit=5,
)

METER_CLASS_COUNTS = f"""
WITH readings AS ({CURATED_READINGS})
{counts_of("readings", "tipo_medidor", "classe_tensao_aneel", "classe_fp")}
"""

LOAD_PROFILE = f"""
SELECT tipo_medidor, periodo_dia, {mean("delta_kwh_ajustado", 4)} AS kwh_medio,
       {mean("kw_demanda", 3)} AS demanda_media_kw, count(*) AS leituras
FROM ({CURATED_READINGS}) GROUP BY ALL
"""

VOLTAGE_BY_REGION = f"""
SELECT regional, count(*) AS total_leituras,
       {count_where("classe_tensao_aneel = 'CRITICA'")} AS tensao_critica,
       {count_where("classe_tensao_aneel = 'PRECARIA'")} AS tensao_precaria,
       {mean("desvio_tensao_pct", 2)} AS desvio_medio_pct
FROM ({CURATED_READINGS}) GROUP BY regional
"""

VOLTAGE_FLAG_AUDIT = f"""
SELECT medidor_id, count(*) AS readings, {count_where("outside")} AS outside_readings,
       {count_where("flagged")} AS flagged_readings,
       {count_where("outside AND NOT flagged")} AS missed,
       {count_where("flagged AND NOT outside")} AS false_flags
FROM (SELECT medidor_id, classe_tensao_aneel <> 'ADEQUADA' AS outside,
             is_tensao_critica IS TRUE AS flagged
      FROM ({CURATED_READINGS}) WHERE tensao_v IS NOT NULL)
GROUP BY medidor_id
"""

VOLTAGE_CONFORMITY = f"""
SELECT medidor_id, count(*) AS readings,
       avg(if(classe_tensao_aneel = 'PRECARIA', 100, 0)) AS drp_pct,
       avg(if(classe_tensao_aneel = 'CRITICA', 100, 0)) AS drc_pct,
       drp_pct > 3 OR drc_pct > 0.5 AS violation
FROM ({CURATED_READINGS})
WHERE medidor_id IS NOT NULL AND tensao_v > 0 AND (num_interrupcoes > 0) IS NOT TRUE
GROUP BY medidor_id
"""

FEEDER_PEAK_DEMAND = f"""
WITH metered AS (
    SELECT alimentador_id, time_bucket(INTERVAL 15 MINUTE, ts_leitura) AS slot, medidor_id,
           max(kw_demanda) AS meter_kw
    FROM ({_DIFFERENCED}) GROUP BY ALL),
loaded AS (
    SELECT alimentador_id, slot, sum({decimal("meter_kw")})::DOUBLE AS kw
    FROM metered WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL)
SELECT alimentador_id, slot::DATE AS day, count(*) AS slots,
       first(slot ORDER BY kw DESC, slot) AS peak_at, max(kw) AS peak_kw, avg(kw) AS mean_kw,
       mean_kw / nullif(peak_kw, 0) AS load_factor
FROM loaded GROUP BY alimentador_id, day
"""

METER_COMPLETENESS = f"""
WITH slots AS (
    SELECT medidor_id, time_bucket(INTERVAL 15 MINUTE, ts_leitura) AS slot,
           date_diff('minute', lag(slot) OVER ({_METER}), slot) // 15 - 1 AS gap
    FROM ({_DIFFERENCED}) WHERE ts_leitura IS NOT NULL)
SELECT medidor_id, alimentador_id, count(slot) AS readings, count(DISTINCT slot) AS filled_slots,
       min(slot) AS first_slot, max(slot) AS last_slot,
       coalesce(date_diff('minute', first_slot, last_slot) // 15 + 1 - filled_slots, 0)
           AS missing_slots,
       greatest(max(gap), 0) AS longest_gap
FROM meters LEFT JOIN slots USING (medidor_id) GROUP BY medidor_id, alimentador_id
"""

METER_OUTAGE_CONFIRMATION = f"""
WITH outages AS (
    SELECT alimentador_id AS feeder, ts_evento AS began,
           ts_evento + to_seconds(round(greatest(duracao_interrupcao_min, 0) * 60)) AS ended
    FROM ({CURATED_EVENTS}) WHERE {IS_OUTAGE})
SELECT leitura_id, medidor_id, alimentador_id, ts_leitura, count(feeder) AS matching_outages,
       count(feeder) > 0 AS confirmed
FROM (FROM ({_DIFFERENCED}) WHERE num_interrupcoes > 0)
LEFT JOIN outages
  ON feeder = alimentador_id AND began <= ts_leitura AND ended >= ts_leitura - INTERVAL 15 MINUTE
GROUP BY ALL
"""

LASTING_DROPS = f"""
WITH days AS (
    SELECT medidor_id, {utc("ts_leitura")}::DATE AS day, avg(kwh_intervalo) AS use
    FROM (FROM meter_history WHERE medidor_id IS NOT NULL
          QUALIFY registro_id = max(registro_id) OVER (PARTITION BY medidor_id, ts_leitura))
    WHERE kwh_intervalo >= 0 AND is_leitura_estimada IS NOT TRUE
    GROUP BY ALL HAVING count(*) >= 48),
levels AS (
    SELECT medidor_id, day, use / nullif(median(use) OVER (PARTITION BY tipo, day), 0) AS level
    FROM days LEFT JOIN meters USING (medidor_id) QUALIFY level IS NOT NULL),
aged AS (SELECT *, rank() OVER (PARTITION BY medidor_id ORDER BY day DESC) AS age FROM levels),
candidates AS (
    SELECT medidor_id, c.day AS change_day, avg(d.level) FILTER (d.day < c.day) AS baseline,
           avg(d.level) FILTER (d.day >= c.day) / baseline AS ratio,
           avg(d.level) FILTER (d.age <= 7) / baseline AS recent_ratio
    FROM levels c JOIN aged d USING (medidor_id) GROUP BY medidor_id, c.day
    HAVING baseline > 0 AND {count_where("d.day < c.day")} >= 7
       AND {count_where("d.day >= c.day")} >= 7)
SELECT * EXCLUDE (baseline), ratio <= 0.6 AND recent_ratio <= 0.6 AS lasting_drop
FROM (FROM candidates QUALIFY ratio <= min(ratio) OVER (PARTITION BY medidor_id) + 1e-9)
QUALIFY change_day = min(change_day) OVER (PARTITION BY medidor_id)
"""
