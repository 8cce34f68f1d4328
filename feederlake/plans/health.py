"""Asset health: feeder and device failure rates, and recommended maintenance."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    date_add,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    lower,
    next_day,
    pmod,
    trim,
    unix_date,
    when,
)

from feederlake import policy as rules
from feederlake.functions.basics import bucket_by_upper_bound, lookup, fill_null
from feederlake.functions.events import is_failure, weighted_score
from feederlake.functions.numeric import to_decimal, exact_mean, rounded_ratio
from feederlake.functions.times import HOUR_SECONDS, seconds_between, utc_date
from feederlake.policy import ScoreWeight
from feederlake.schemas import (
    FAULT,
    FEEDER_KEY,
    LAYOUT_VERSION,
    OVERLOAD_ALARM,
    RECLOSE,
    TEMPERATURE_ALARM,
)

HEALTH_COLUMNS = (
    *FEEDER_KEY,
    "se_capacidade_mva",
    "se_idade_anos",
    "total_falhas",
    "falhas_equipamento",
    "religamentos",
    "alarmes_sobrecarga",
    "alarmes_temperatura",
    "total_clientes_afetados",
    "media_clientes_por_evento",
    "mttr_min",
    "duracao_max_min",
    "mtbf_horas",
    "score_criticidade_medio",
    "falhas_climaticas",
    "falhas_tecnicas",
    "eventos_criticos",
    "eventos_altos",
    "score_frequencia",
    "score_mttr",
    "score_criticos",
    "score_mtbf",
    "score_impacto",
    "indice_saude",
    "classificacao_saude",
    "acao_recomendada",
    "prazo_intervencao_dias",
    "versao_gold",
)


def compute_feeder_health(events: DataFrame) -> DataFrame:
    """Compute each feeder's all-time health index, maintenance action and deadline."""
    health_class = col("classificacao_saude")
    maintenance_columns = {
        "acao_recomendada": lookup(health_class, rules.MAINTENANCE_ACTIONS),
        "prazo_intervencao_dias": lookup(health_class, rules.MAINTENANCE_DAYS),
        "versao_gold": lit(LAYOUT_VERSION),
    }
    scored = with_health_index(compute_feeder_reliability(events))
    return scored.withColumns(maintenance_columns).selectExpr(*HEALTH_COLUMNS)


def compute_feeder_reliability(events: DataFrame) -> DataFrame:
    """Compute failure counts, customer impact, and mean time to repair and between faults.

    Returns one row per feeder and reported location. Mean time to repair (MTTR) is per row, while
    mean time between faults (MTBF) is computed across all of the feeder's locations.
    """
    event_type = col("tipo_evento")
    severity = col("severidade")
    is_weather_event = col("is_evento_climatico")
    location_stats = (
        events.filter(is_failure())
        .groupBy(*FEEDER_KEY, "se_capacidade_mva", "se_idade_anos")
        .agg(
            count("*").alias("total_falhas"),
            count_if(event_type == FAULT).alias("falhas_equipamento"),
            count_if(event_type == RECLOSE).alias("religamentos"),
            count_if(event_type == OVERLOAD_ALARM).alias("alarmes_sobrecarga"),
            count_if(event_type == TEMPERATURE_ALARM).alias("alarmes_temperatura"),
            F.sum("clientes_afetados").alias("total_clientes_afetados"),
            avg("clientes_afetados").alias("media_clientes_por_evento"),
            exact_mean("duracao_interrupcao_min").alias("mttr_min"),
            F.max("duracao_interrupcao_min").alias("duracao_max_min"),
            exact_mean("score_criticidade").alias("score_criticidade_medio"),
            count_if(is_weather_event).alias("falhas_climaticas"),
            count_if(~is_weather_event).alias("falhas_tecnicas"),
            count_if(severity == "CRITICO").alias("eventos_criticos"),
            count_if(severity == "ALTO").alias("eventos_altos"),
            *_fault_span_aggs(),
        )
    )
    feeder_window = Window.partitionBy("alimentador_id")
    mtbf_columns = _mtbf_columns(
        F.min("first_fault").over(feeder_window),
        F.max("last_fault").over(feeder_window),
        F.sum("timed_faults").over(feeder_window),
    )
    return location_stats.withColumns(mtbf_columns).drop(
        "first_fault", "last_fault", "timed_faults"
    )


def _fault_span_aggs() -> list[Column]:
    is_fault = (col("tipo_evento") == FAULT) & isnotnull("alimentador_id")
    fault_ts = when(is_fault, col("ts_evento"))
    return [
        F.min(fault_ts).alias("first_fault"),
        F.max(fault_ts).alias("last_fault"),
        count(fault_ts).alias("timed_faults"),
    ]


def _mtbf_columns(
    first_ts: Column, last_ts: Column, fault_count: Column
) -> dict[str, Column]:
    """Compute MTBF without sorting, since gaps between consecutive faults sum to the total span."""
    gap_count = greatest(fault_count - 1, lit(0))
    mtbf_hours = rounded_ratio(
        to_decimal(seconds_between(first_ts, last_ts)), gap_count * HOUR_SECONDS, 2
    )
    return {"pares_falha": gap_count, "mtbf_horas": fill_null(mtbf_hours, 0.0)}


def with_health_index(reliability: DataFrame) -> DataFrame:
    """Add five component scores, their sum `indice_saude` and its class; higher is healthier."""

    def decreasing_score(metric: str, weight: ScoreWeight) -> Column:
        return greatest(weight.points - weighted_score(col(metric), weight), lit(0.0))

    def increasing_score(metric: str, weight: ScoreWeight) -> Column:
        return least(weighted_score(fill_null(metric, 0.0), weight), lit(weight.points))

    scores = {
        "score_frequencia": decreasing_score("total_falhas", rules.FREQUENCY_WEIGHT),
        "score_mttr": decreasing_score("mttr_min", rules.MTTR_WEIGHT),
        "score_criticos": decreasing_score(
            "eventos_criticos", rules.CRITICAL_EVENTS_WEIGHT
        ),
        "score_mtbf": increasing_score("mtbf_horas", rules.MTBF_WEIGHT),
        "score_impacto": decreasing_score(
            "total_clientes_afetados", rules.IMPACT_WEIGHT
        ),
    }
    return (
        reliability.withColumns(
            {name: F.round(score, 1) for name, score in scores.items()}
        )
        .withColumn("indice_saude", F.round(sum(map(col, scores)), 1))
        .withColumn(
            "classificacao_saude",
            bucket_by_upper_bound(col("indice_saude"), rules.HEALTH_CLASSES),
        )
    )


def compute_rolling_health(events: DataFrame, weeks: int = 4) -> DataFrame:
    """Compute feeder health each Monday over the trailing `weeks`, with week-over-week change."""
    failures = events.filter(is_failure()).dropna(
        subset=["alimentador_id", "ts_evento"]
    )
    next_monday = next_day(utc_date(col("ts_evento")), "Monday")
    as_of_dates = array(*(date_add(next_monday, 7 * week) for week in range(weeks)))
    rolling_stats = (
        failures.withColumn("as_of", explode(as_of_dates))
        .groupBy("alimentador_id", "as_of")
        .agg(
            count("*").alias("total_falhas"),
            exact_mean("duracao_interrupcao_min").alias("mttr_min"),
            count_if(col("severidade") == "CRITICO").alias("eventos_criticos"),
            F.sum("clientes_afetados").alias("total_clientes_afetados"),
            *_fault_span_aggs(),
        )
        .withColumns(
            _mtbf_columns(col("first_fault"), col("last_fault"), col("timed_faults"))
        )
    )
    previous_week_window = (
        Window.partitionBy("alimentador_id")
        .orderBy(unix_date("as_of"))
        .rangeBetween(-7, -7)
    )
    index_change = col("indice_saude") - F.max("indice_saude").over(
        previous_week_window
    )
    return with_health_index(rolling_stats).select(
        "alimentador_id",
        "as_of",
        "total_falhas",
        "mttr_min",
        "mtbf_horas",
        "indice_saude",
        "classificacao_saude",
        F.round(index_change, 1).alias("index_change"),
    )


def compute_equipment_failure_rates(
    events: DataFrame, equipment: DataFrame
) -> DataFrame:
    """Compute faults per registered device by type, manufacturer and decade of manufacture."""
    device_stats = (
        events.filter(col("tipo_evento") == FAULT)
        .groupBy(col("equipamento_id").alias("id"))
        .agg(
            count("*").alias("device_faults"),
            F.sum("clientes_afetados").alias("customers"),
        )
    )
    year = col("ano_fabricacao")
    fault_count = fill_null(F.sum("device_faults"), 0)
    return (
        equipment.join(device_stats, "id", "left")
        .groupBy(
            "tipo",
            lower(trim("fabricante")).alias("maker"),
            (year - pmod(year, lit(10))).alias("made_from"),
        )
        .agg(
            count("*").alias("devices"),
            count("device_faults").alias("failed_devices"),
            fault_count.alias("faults"),
            (fault_count / count("*")).alias("faults_per_device"),
            fill_null(F.sum("customers"), 0).alias("customers_affected"),
        )
    )
