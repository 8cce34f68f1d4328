"""The results of `queries.quality` in DuckDB SQL."""

from feederlake.queries.common_sql import count_where, counts_of, ranked, utc

EVENT_NULL_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS field_name, count(*) AS total_rows, count(*) - count({name}) AS null_rows,
           null_rows / greatest(total_rows, 1) * 100 AS null_pct, null_rows = 0 AS complete
    FROM grid_events"""
    for name in (
        "evento_id",
        "tipo_evento",
        "severidade",
        "subestacao_id",
        "alimentador_id",
        "timestamp_evento",
    )
)

EVENT_COVERAGE = """
SELECT count(*) AS total_rows, sum(clientes_afetados)::BIGINT AS customers_affected,
       count(DISTINCT subestacao_id) AS substation_count,
       count(DISTINCT alimentador_id) AS feeder_count
FROM grid_events
"""

READING_QUALITY = f"""
SELECT count(*) AS total, {count_where("is_anomalia_consumo")} AS anomalias,
       {count_where("is_tensao_critica")} AS tensao_critica,
       {count_where("is_possivel_fraude")} AS fraudes,
       {count_where("is_leitura_estimada")} AS estimadas,
       anomalias / nullif(total, 0) * 100 AS pct_anomalias,
       tensao_critica / nullif(total, 0) * 100 AS pct_tensao_critica,
       avg(kwh_ativo) AS kwh_medio, avg(tensao_v) AS tensao_media_v
FROM meter_readings
"""

DUPLICATE_RATES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) AS raw_rows, count(DISTINCT [{key}]) AS kept_rows,
           raw_rows - kept_rows AS removed_rows,
           removed_rows / nullif(raw_rows, 0) * 100 AS removed_pct
    FROM {table}"""
    for table, key in (("grid_events", "evento_id"), ("meter_readings", "leitura_id"))
)

RAW_VALUE_COUNTS = f"""
{counts_of("grid_events", "'grid_events' AS table_name", "tipo_evento", "severidade", "regional")}
UNION ALL {counts_of("meter_readings", "'meter_readings'", "tipo_medidor", "regional")}
"""

FLAGGED_VOLTAGE_BY_REGION = f"""
SELECT regional, count(*) AS total, {count_where("is_tensao_critica")} AS criticos
FROM meter_readings GROUP BY regional
"""

LATEST_READINGS = ranked(
    f"""SELECT medidor_id, tipo_medidor, alimentador_id, kwh_ativo, tensao_v, is_possivel_fraude,
               {utc("_ingest_timestamp")} AS _ingest_timestamp, _kafka_partition, _kafka_offset
        FROM meter_readings""",
    first="_ingest_timestamp DESC, _kafka_partition DESC",
    ties="_kafka_offset DESC",
    limit=20,
)

FLAGGED_READINGS = f"""
SELECT leitura_id, medidor_id, cliente_id, alimentador_id, municipio, kwh_ativo,
       {utc("_ingest_timestamp")} AS _ingest_timestamp
FROM meter_readings WHERE is_possivel_fraude ORDER BY _ingest_timestamp DESC
"""
