"""Build the curated event table and derive alarms from events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    current_timestamp,
    date_format,
    isnotnull,
    lit,
    md5,
    to_json,
    upper,
)

from feederlake.functions.basics import bucket_by_lower_bound
from feederlake.functions.events import criticality, is_severe, is_weather, outage_class
from feederlake.functions.times import calendar_features, minutes_between, parse_time
from feederlake.operators.intervals import with_next_end
from feederlake.plans.raw import get_latest_records, get_latest_full_records
from feederlake.policy import CRITICALITY_BANDS, DEFAULT_POLICY, Policy
from feederlake.schemas import (
    ALARMS,
    EVENTS,
    FEEDER_KEY,
    LAYOUT_VERSION,
    OUTAGE_END,
    OUTAGE_START,
)

CURATED_COLUMNS = (
    *EVENTS.raw_fields,
    "se_capacidade_mva",
    "se_tensao_kv",
    "se_idade_anos",
    "se_latitude",
    "se_longitude",
    "ts_evento",
    "ts_ingestao",
    "duracao_interrupcao_min",
    "is_evento_climatico",
    "classe_aneel",
    "score_criticidade",
    "faixa_criticidade",
    "hora_evento",
    "dia_semana",
    "periodo_dia",
    "silver_processado_em",
    "versao_silver",
)
# Curated columns required by the indicator tables.
INDICATOR_FIELDS = (
    *FEEDER_KEY,
    "tipo_evento",
    "severidade",
    "clientes_afetados",
    "se_capacidade_mva",
    "se_idade_anos",
    "ts_evento",
    "duracao_interrupcao_min",
    "is_evento_climatico",
    "score_criticidade",
)


def curate_events(
    raw: DataFrame, substations: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Deduplicate events and add substation attributes, duration, regulatory class and criticality.

    Only duplicates, outage starts and outage ends are shuffled. Paired outages are rebalanced by
    month and region; other events keep their input partitioning. `raw` is scanned several times,
    so it must be materialized.
    """
    deduplicated = deduplicate_full_events(raw)
    is_outage_boundary = (
        col("tipo_evento").isin(OUTAGE_START, OUTAGE_END).eqNullSafe(True)
    )
    other_events = deduplicated.filter(~is_outage_boundary).withColumn(
        "duracao_interrupcao_min", col("duracao_estimada_min")
    )
    paired = with_durations(deduplicated.filter(is_outage_boundary), policy).hint(
        "rebalance", "_ano", "_mes", "regional"
    )
    events = paired.unionByName(other_events, allowMissingColumns=True)
    return classify_events(events, substations, policy)


def kept_events(raw: DataFrame) -> DataFrame:
    """Return the latest record for each event, with its timestamp parsed into `ts_evento`."""
    return get_latest_records(_with_event_timestamp(raw), EVENTS)


def deduplicate_full_events(raw: DataFrame) -> DataFrame:
    """Deduplicate like `kept_events`, for a materialized table when all columns are needed."""
    return _with_event_timestamp(get_latest_full_records(raw, EVENTS))


def _with_event_timestamp(raw: DataFrame) -> DataFrame:
    return raw.withColumn("ts_evento", parse_time(col("timestamp_evento")))


def timed_events(raw: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Deduplicate events with `kept_events` and add their durations."""
    return with_durations(kept_events(raw), policy)


def with_durations(events: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add `duracao_interrupcao_min`: measured if the outage has an end event, otherwise estimated.

    Start and end events share no outage id, so each start is matched to the next end on the same
    feeder. `id_fim`, `ts_fim` and `duracao_real_min` are derived from the matched end event.
    """
    event_type = col("tipo_evento")
    paired = with_next_end(
        events,
        "_end",
        key="alimentador_id",
        row_id="evento_id",
        time="ts_evento",
        is_start=(event_type == OUTAGE_START) & isnotnull("evento_id"),
        is_end=event_type == OUTAGE_END,
        max_seconds=policy.max_outage_seconds,
    )
    measured_minutes = minutes_between(col("ts_evento"), col("_end.ts_evento"))
    return paired.withColumns(
        {
            "id_fim": col("_end.evento_id"),
            "ts_fim": col("_end.ts_evento"),
            "duracao_real_min": measured_minutes,
            "duracao_interrupcao_min": coalesce(
                measured_minutes, "duracao_estimada_min"
            ),
        }
    ).drop("_end")


def build_substation_profiles(
    substations: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Select the substation attributes used to enrich events, keyed by `subestacao_id`."""
    return substations.select(
        col("se_id").alias("subestacao_id"),
        "se_capacidade_mva",
        "se_tensao_kv",
        (policy.as_of_year - col("se_ano_instalacao")).alias("se_idade_anos"),
        "se_latitude",
        "se_longitude",
    )


def classify_events(
    events: DataFrame, substations: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Enrich `timed_events` output into curated rows, keeping events with no substation match."""
    enriched = events.join(
        build_substation_profiles(substations, policy), "subestacao_id", "left"
    )
    is_weather_event = is_weather(
        col("precipitacao_mm"), col("velocidade_vento_kmh"), policy
    )
    score = criticality(
        severity=col("severidade"),
        customers=col("clientes_afetados"),
        minutes=col("duracao_estimada_min"),
        age=col("se_idade_anos"),
    )
    classified = enriched.withColumns(
        {
            **calendar_features(col("ts_evento"), "hora_evento"),
            "ts_ingestao": parse_time(col("timestamp_ingestao")),
            "is_evento_climatico": is_weather_event,
            "classe_aneel": outage_class(col("tipo_evento"), is_weather_event),
            "score_criticidade": score,
            "silver_processado_em": col("_ingest_timestamp"),
            "versao_silver": lit(LAYOUT_VERSION),
        }
    )
    band = bucket_by_lower_bound(col("score_criticidade"), CRITICALITY_BANDS)
    return classified.withColumn("faixa_criticidade", band).selectExpr(*CURATED_COLUMNS)


def pair_outage_events(events: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Pair each outage start in `kept_events` output with its matching end event."""
    paired = with_durations(
        events.filter(col("tipo_evento").isin(OUTAGE_START, OUTAGE_END)), policy
    )
    return paired.filter(col("tipo_evento") == OUTAGE_START).select(
        "evento_id",
        "alimentador_id",
        col("ts_evento").alias("ts_inicio"),
        "id_fim",
        "ts_fim",
        "duracao_real_min",
        "duracao_interrupcao_min",
    )


def derive_alarms(events: DataFrame, source_system: str = "FEEDERLAKE") -> DataFrame:
    """Build one alarm payload per severe event from a batch or streaming DataFrame.

    The alarm id is a hash of the event id, so re-emitted alarms can be deduplicated.
    """
    event_key = to_json(array("evento_id"))
    alarms = events.filter(is_severe()).withColumns(
        {
            "alarme_id": concat(lit("ALM-"), upper(md5(event_key))),
            "tipo_alarme": concat(lit("ALARME_"), "tipo_evento"),
            "descricao": concat(
                lit("Alarme gerado a partir de evento: "), "tipo_evento"
            ),
            "valor_medido": col("corrente_a"),
            "valor_limite": lit(0.0),
            "unidade": lit("A"),
            "acao_recomendada": lit("Despachar equipe de manutencao"),
            "requer_desligamento": col("severidade") == "CRITICO",
            "timestamp_alarme": col("timestamp_evento"),
            "timestamp_ingestao": date_format(
                current_timestamp(), "yyyy-MM-dd'T'HH:mm:ssxxx"
            ),
            "evento_id_origem": col("evento_id"),
            "fonte_sistema": lit(source_system),
            "versao_schema": lit(LAYOUT_VERSION),
        }
    )
    return alarms.selectExpr(*ALARMS.fields)
