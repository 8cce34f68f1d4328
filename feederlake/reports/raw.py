"""Reports on the message backlog and the raw tables, including duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    length,
    lit,
    xxhash64,
)

from feederlake.functions.basics import fill_null, build_struct
from feederlake.functions.numeric import percent
from feederlake.operators.ranking import top_k
from feederlake.schemas import LOAD_ORDER
from feederlake.sources.codec import as_text

# Fields required to locate and classify an event.
CRITICAL_EVENT_FIELDS = (
    "evento_id",
    "tipo_evento",
    "severidade",
    "subestacao_id",
    "alimentador_id",
    "timestamp_evento",
)

# Maps each level of the network hierarchy to its key column.
_NETWORK_LEVELS = {
    "feeder": "alimentador_id",
    "substation": "subestacao_id",
    "region": "regional",
}


def summarize_backlog(messages: DataFrame) -> DataFrame:
    """Summarize the size, offset range, time range and missing offsets of each topic partition."""
    min_offset = F.min("msg_offset")
    max_offset = F.max("msg_offset")
    message_count = count("*")
    return messages.groupBy("msg_topic", "msg_partition").agg(
        message_count.alias("messages"),
        min_offset.alias("first_offset"),
        max_offset.alias("last_offset"),
        (max_offset - min_offset + 1 - message_count).alias("missing_offsets"),
        F.min("msg_timestamp").alias("first_time"),
        F.max("msg_timestamp").alias("last_time"),
        fill_null(F.sum(length("msg_value")), 0).alias("value_bytes"),
    )


def preview_messages(messages: DataFrame, limit: int = 3) -> DataFrame:
    """Return up to `limit` messages with keys and values decoded as strings for inspection."""
    return as_text(messages.limit(limit))


def event_coverage(raw_events: DataFrame) -> DataFrame:
    """Count events, affected customers, and distinct substations and feeders."""
    return raw_events.agg(
        count("*").alias("total_rows"),
        F.sum("clientes_afetados").alias("customers_affected"),
        count_distinct("subestacao_id").alias("substation_count"),
        count_distinct("alimentador_id").alias("feeder_count"),
    )


def reading_quality(raw_readings: DataFrame) -> DataFrame:
    """Summarize quality flags and mean measurements as reported by the meters."""
    total = count("*")
    anomaly_count = count_if("is_anomalia_consumo")
    critical_count = count_if("is_tensao_critica")
    return raw_readings.agg(
        total.alias("total"),
        anomaly_count.alias("anomalias"),
        critical_count.alias("tensao_critica"),
        count_if("is_possivel_fraude").alias("fraudes"),
        count_if("is_leitura_estimada").alias("estimadas"),
        percent(anomaly_count, total).alias("pct_anomalias"),
        percent(critical_count, total).alias("pct_tensao_critica"),
        avg("kwh_ativo").alias("kwh_medio"),
        avg("tensao_v").alias("tensao_media_v"),
    )


def flagged_voltage_by_region(raw_readings: DataFrame) -> DataFrame:
    """Count total readings and meter-flagged critical voltage readings per region."""
    return raw_readings.groupBy("regional").agg(
        count("*").alias("total"), count_if("is_tensao_critica").alias("criticos")
    )


def latest_readings(raw_readings: DataFrame, limit: int = 20) -> DataFrame:
    """Return the most recently ingested readings."""
    output_cols = (
        "medidor_id",
        "tipo_medidor",
        "alimentador_id",
        "kwh_ativo",
        "tensao_v",
    )
    readings = raw_readings.select(*output_cols, "is_possivel_fraude", *LOAD_ORDER)
    return top_k(readings, [desc(name) for name in LOAD_ORDER], limit)


def flagged_readings(raw_readings: DataFrame) -> DataFrame:
    """Return all readings flagged by the meter as possible fraud, most recently ingested first."""
    output_cols = (
        "leitura_id",
        "medidor_id",
        "cliente_id",
        "alimentador_id",
        "municipio",
        "kwh_ativo",
    )
    # Rows in a batch share one ingestion timestamp, so sort on all of LOAD_ORDER to avoid skew.
    sorted_readings = raw_readings.filter("is_possivel_fraude").orderBy(
        *map(desc, LOAD_ORDER)
    )
    return sorted_readings.select(*output_cols, "_ingest_timestamp")


def approx_customer_base(
    raw_readings: DataFrame, precision_bits: int = 13
) -> DataFrame:
    """Estimate the distinct customer count at each level of the network hierarchy.

    One HyperLogLog sketch is built per reported feeder, substation and region combination and then
    rolled up, so customer IDs are never shuffled. The standard error is about
    1.04 / sqrt(2 ** precision_bits), or 1.1% by default.
    """
    sketch = hll_sketch_agg(xxhash64("cliente_id"), precision_bits)
    feeder_sketches = (
        raw_readings.filter(isnotnull("cliente_id"))
        .groupBy(*_NETWORK_LEVELS.values())
        .agg(count("*").alias("rows"), sketch.alias("sketch"))
    )
    agg_exprs = [
        fill_null(F.sum("rows"), 0).alias("readings"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("customers"),
    ]
    nodes = (
        build_struct(tier=tier, node=col(key_col))
        for tier, key_col in _NETWORK_LEVELS.items()
    )
    by_node = feeder_sketches.select(inline(array(*nodes)), "rows", "sketch").groupBy(
        "tier", "node"
    )
    network_totals = feeder_sketches.agg(lit("network").alias("tier"), *agg_exprs)
    return by_node.agg(*agg_exprs).unionByName(network_totals, allowMissingColumns=True)
