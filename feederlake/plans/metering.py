"""Meter-level reports: flag audits, voltage conformity, completeness and outage reconciliation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lag,
    lit,
    rint,
    unix_micros,
)

from feederlake.functions.basics import fill_null
from feederlake.functions.events import is_outage
from feederlake.functions.meters import is_voltage_adequate
from feederlake.functions.times import (
    HOUR_SECONDS,
    MICROS_PER_SECOND,
    time_bucket_index,
    slot_start,
)
from feederlake.operators.intervals import with_covering_count
from feederlake.policy import (
    CRITICAL_LIMIT_PCT,
    PRECARIOUS_LIMIT_PCT,
    READING_SLOT_SECONDS,
)


def audit_voltage_flags(readings: DataFrame) -> DataFrame:
    """Count mismatches between each meter's reported voltage flag and its measured voltage."""
    is_out_of_range = ~is_voltage_adequate(col("tensao_v"), col("tensao_nominal_v"))
    is_flagged = fill_null("is_tensao_critica", False)
    return (
        readings.filter(isnotnull("tensao_v"))
        .groupBy("medidor_id")
        .agg(
            count("*").alias("readings"),
            count_if(is_out_of_range).alias("outside_readings"),
            count_if(is_flagged).alias("flagged_readings"),
            count_if(is_out_of_range & ~is_flagged).alias("missed"),
            count_if(is_flagged & ~is_out_of_range).alias("false_flags"),
        )
    )


def compute_voltage_conformity(readings: DataFrame) -> DataFrame:
    """Compute each meter's percentage of readings with precarious (DRP) and critical (DRC) voltage.

    Exceeding either limit is a supply quality violation. Readings with no voltage or with an
    interruption are excluded, since outages are accounted for elsewhere.
    """
    is_supplied = (col("tensao_v") > 0) & (fill_null("num_interrupcoes", 0) <= 0)
    voltage_class = col("classe_tensao_aneel")
    reading_count = count("*")
    precarious_pct = count_if(voltage_class == "PRECARIA") * 100 / reading_count
    critical_pct = count_if(voltage_class == "CRITICA") * 100 / reading_count
    is_violation = (precarious_pct > PRECARIOUS_LIMIT_PCT) | (
        critical_pct > CRITICAL_LIMIT_PCT
    )
    return (
        readings.filter(is_supplied & isnotnull("medidor_id"))
        .groupBy("medidor_id")
        .agg(
            reading_count.alias("readings"),
            precarious_pct.alias("drp_pct"),
            critical_pct.alias("drc_pct"),
            is_violation.alias("violation"),
        )
    )


def compute_meter_completeness(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Count the filled and missing 15-minute slots for each registered meter.

    Readings are aggregated by slot first, so the time range bounds each window partition's size.
    """
    slot = time_bucket_index(col("ts_leitura"), READING_SLOT_SECONDS).alias("slot")
    slot_counts = (
        readings.select("medidor_id", slot)
        .dropna()
        .groupBy("medidor_id", "slot")
        .count()
    )
    previous_slot = lag("slot").over(Window.partitionBy("medidor_id").orderBy("slot"))
    meter_stats = (
        slot_counts.withColumn("gap", col("slot") - previous_slot - 1)
        .groupBy("medidor_id")
        .agg(
            F.sum("count").alias("readings"),
            count("*").alias("filled_slots"),
            slot_start(F.min("slot"), READING_SLOT_SECONDS).alias("first_slot"),
            slot_start(F.max("slot"), READING_SLOT_SECONDS).alias("last_slot"),
            F.sum("gap").alias("missing_slots"),
            F.max("gap").alias("longest_gap"),
        )
    )
    registered_meters = meters.select("medidor_id", "alimentador_id")
    return registered_meters.join(meter_stats, "medidor_id", "left").fillna(0)


def match_readings_to_outages(readings: DataFrame, events: DataFrame) -> DataFrame:
    """Count the recorded outages that match each reading reporting an interruption.

    A reading covers the preceding slot, so an outage matches readings taken from its start until
    one slot after its end.
    """
    interrupted_readings = readings.filter(col("num_interrupcoes") > 0)
    start_micros = unix_micros("ts_evento")
    window_seconds = (
        greatest("duracao_interrupcao_min", lit(0.0)) * 60 + READING_SLOT_SECONDS
    )
    match_counts = with_covering_count(
        interrupted_readings.select(
            "leitura_id", "medidor_id", "alimentador_id", "ts_leitura"
        ),
        events.filter(is_outage()),
        "matching_outages",
        key="alimentador_id",
        at=unix_micros("ts_leitura"),
        start=start_micros,
        end=start_micros + rint(window_seconds * MICROS_PER_SECOND).cast("bigint"),
        stretch=HOUR_SECONDS * MICROS_PER_SECOND,
    )
    return match_counts.withColumn("confirmed", col("matching_outages") > 0)
