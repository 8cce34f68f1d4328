"""Reports on curated events and readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    lit,
    percentile_approx,
    when,
)

from feederlake.functions.events import is_outage
from feederlake.functions.numeric import exact_mean, percent, rounded_mean
from feederlake.functions.times import day_period
from feederlake.operators.profiles import union_with_label, value_counts
from feederlake.operators.ranking import top_k

_FEEDER_MUNICIPALITY_KEY = ("alimentador_id", "regional", "municipio")


def class_counts(events: DataFrame, readings: DataFrame) -> DataFrame:
    """Count events, regulated outages and readings by each of their classes and bands."""
    event_fields = (
        "tipo_evento",
        "classe_aneel",
        "faixa_criticidade",
        "is_evento_climatico",
        "periodo_dia",
    )
    reading_fields = ("classe_tensao_aneel", "faixa_anomalia", "nivel_suspeita")
    subjects = when(is_outage(), lit(["events", "outages"])).otherwise(lit(["events"]))
    labelled_events = events.withColumn("subject", explode(subjects))
    event_counts = value_counts(labelled_events, event_fields, by=["subject"]).filter(
        (col("subject") == "events") | (col("field_name") == "classe_aneel")
    )
    reading_counts = union_with_label(
        "subject", {"readings": value_counts(readings, reading_fields)}
    )
    return event_counts.union(reading_counts)


def criticality_by_region(events: DataFrame) -> DataFrame:
    """Compute mean criticality, event count and total affected customers by region."""
    return events.groupBy("regional").agg(
        exact_mean("score_criticidade").alias("score_medio"),
        count("*").alias("total_eventos"),
        F.sum("clientes_afetados").alias("clientes_afetados"),
    )


def event_matrix(events: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top combinations of region, class and criticality band by affected customers."""
    key = ("regional", "classe_aneel", "faixa_criticidade")
    group_stats = events.groupBy(*key).agg(
        count("*").alias("total"),
        F.sum("clientes_afetados").alias("clientes_afetados"),
        rounded_mean("score_criticidade", 1).alias("score_medio"),
        count_if("is_evento_climatico").alias("eventos_climaticos"),
    )
    return top_k(group_stats, [desc("clientes_afetados"), *key], limit)


def top_outage_feeders(events: DataFrame, limit: int = 5) -> DataFrame:
    """Return the feeders whose outages affected the most customers."""
    feeder_stats = (
        events.filter(is_outage())
        .groupBy(*_FEEDER_MUNICIPALITY_KEY)
        .agg(
            count("*").alias("total_eventos"),
            F.sum("clientes_afetados").alias("total_clientes_afetados"),
            exact_mean("score_criticidade").alias("score_medio"),
        )
    )
    return top_k(
        feeder_stats,
        [desc("total_clientes_afetados"), *_FEEDER_MUNICIPALITY_KEY],
        limit,
    )


def signal_rates(readings: DataFrame) -> DataFrame:
    """Compute the rates of negative consumption deltas and suspected fraud."""
    total = count("*")
    negative_count = count_if("is_delta_negativo")
    suspect_count = count_if("is_suspeita_fraude")
    return readings.agg(
        total.alias("readings"),
        negative_count.alias("negative_deltas"),
        suspect_count.alias("suspects"),
        percent(negative_count, total).alias("negative_pct"),
        percent(suspect_count, total).alias("suspect_pct"),
    )


def meter_class_counts(readings: DataFrame) -> DataFrame:
    """Count each meter type's readings by voltage class and by power-factor class."""
    return value_counts(
        readings, ["classe_tensao_aneel", "classe_fp"], by=["tipo_medidor"]
    )


def load_profile(readings: DataFrame) -> DataFrame:
    """Compute mean consumption and demand by meter type and period of the day."""
    period = day_period(col("ts_leitura")).alias("periodo_dia")
    return readings.groupBy("tipo_medidor", period).agg(
        rounded_mean("delta_kwh_ajustado", 4).alias("kwh_medio"),
        rounded_mean("kw_demanda", 3).alias("demanda_media_kw"),
        count("*").alias("leituras"),
    )


def voltage_by_region(readings: DataFrame) -> DataFrame:
    """Compute critical and precarious reading counts and mean voltage deviation by region."""
    voltage_class = col("classe_tensao_aneel")
    return readings.groupBy("regional").agg(
        count("*").alias("total_leituras"),
        count_if(voltage_class == "CRITICA").alias("tensao_critica"),
        count_if(voltage_class == "PRECARIA").alias("tensao_precaria"),
        rounded_mean("desvio_tensao_pct", 2).alias("desvio_medio_pct"),
    )


def top_fraud_feeders(readings: DataFrame, limit: int = 5) -> DataFrame:
    """Return the feeders with the most suspected fraud readings."""
    feeder_stats = (
        readings.filter("is_suspeita_fraude")
        .groupBy(*_FEEDER_MUNICIPALITY_KEY)
        .agg(
            count("*").alias("suspeitas"),
            rounded_mean("score_fraude", 1).alias("score_medio"),
        )
    )
    return top_k(feeder_stats, [desc("suspeitas"), *_FEEDER_MUNICIPALITY_KEY], limit)


def approx_voltage_percentiles(readings: DataFrame, accuracy: int = 5000) -> DataFrame:
    """Estimate each feeder's p1, p50 and p99 voltage as a fraction of nominal.

    Each estimate is an observed value, with a relative rank error of at most 1 / `accuracy`.
    """
    voltage_ratio = col("tensao_v") / col("tensao_nominal_v")
    quantiles = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    estimates = percentile_approx(voltage_ratio, list(quantiles.values()), accuracy)
    return (
        readings.filter(isnotnull("tensao_v"))
        .groupBy("alimentador_id")
        .agg(
            count("*").alias("readings"),
            F.min(voltage_ratio).alias("lowest"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
            F.max(voltage_ratio).alias("highest"),
        )
    )
