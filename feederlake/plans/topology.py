"""Network topology summaries and referential integrity checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    equal_null,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from feederlake.functions.basics import fill_null
from feederlake.operators.profiles import union_with_label
from feederlake.schemas import EVENTS, FEEDER_KEY, READINGS


def summarize_topology(
    substations: DataFrame, feeders: DataFrame, equipment: DataFrame
) -> DataFrame:
    """Count assets and customers per feeder, substation and region, and for the whole network.

    The network row also counts orphaned feeders and devices, whose parent is not registered.
    """
    sum_cols = ("feeder_count", "device_count", "customers")
    sum_aggs = [fill_null(F.sum(name), 0).alias(name) for name in sum_cols]
    count_aggs = [
        count_distinct("se_regional").alias("region_count"),
        count("se_id").alias("substation_count"),
    ]
    device_counts = equipment.groupBy(col("alimentador_id").alias("node")).agg(
        count("*").alias("device_count")
    )
    feeder_nodes = feeders.select(
        col("id").alias("node"),
        "subestacao_id",
        lit(1).alias("feeder_count"),
        col("num_clientes").alias("customers"),
    )
    feeder_totals = feeder_nodes.join(device_counts, "node", "left")
    substation_totals = feeder_totals.groupBy(col("subestacao_id").alias("se_id")).agg(
        *sum_aggs
    )
    substation_nodes = substations.join(substation_totals, "se_id", "left")
    all_nodes = substations.unionByName(feeder_nodes, True).unionByName(
        device_counts, True
    )
    zero = lit(0)
    tiers = {
        "network": all_nodes.agg(
            lit(None).cast("string").alias("node"), *count_aggs, *sum_aggs
        ),
        "region": substation_nodes.groupBy(col("se_regional").alias("node")).agg(
            *count_aggs, *sum_aggs
        ),
        "substation": substation_nodes.groupBy(col("se_id").alias("node")).agg(
            *count_aggs, *sum_aggs
        ),
        "feeder": feeder_totals.drop("subestacao_id").withColumns(
            {"region_count": zero, "substation_count": zero}
        ),
    }
    return union_with_label("tier", tiers).fillna(0)


def find_topology_mismatches(
    events: DataFrame,
    readings: DataFrame,
    substations: DataFrame,
    feeders: DataFrame,
    equipment: DataFrame,
    meters: DataFrame,
) -> DataFrame:
    """Return one row per mismatch between an event or reading and the network reference data."""
    records_by_kind = {
        EVENTS.kind: _with_asset(
            events, EVENTS.id_field, "equipamento_id", equipment, "id"
        ),
        READINGS.kind: _with_asset(
            readings, READINGS.id_field, "medidor_id", meters, "medidor_id"
        ),
    }
    records = (
        union_with_label("kind", records_by_kind)
        .join(feeders.select("id"), col("alimentador_id") == col("id"), "left")
        .join(substations, col("subestacao_id") == col("se_id"), "left")
    )
    location_mismatch = _is_distinct_from(
        "regional", "se_regional"
    ) | _is_distinct_from("municipio", "se_municipio")
    checks = {
        "unknown_substation": isnull("se_id"),
        "unknown_feeder": isnull("id"),
        "unknown_asset": isnull("asset"),
        "wrong_feeder": isnotnull("asset")
        & _is_distinct_from("alimentador_id", "asset_feeder"),
        "wrong_place": isnotnull("se_id") & location_mismatch,
    }
    problems = array(
        *(when(condition, problem) for problem, condition in checks.items())
    )
    return records.select(
        "kind",
        "record_id",
        explode(problems).alias("problem"),
        "alimentador_id",
        "fonte_sistema",
    ).filter(isnotnull("problem"))


def _with_asset(
    records: DataFrame,
    record_id_col: str,
    foreign_key_col: str,
    registry: DataFrame,
    asset_id_col: str,
) -> DataFrame:
    """Join each record to its registered `asset` and `asset_feeder`, null for unknown assets."""
    assets = registry.selectExpr(
        f"{asset_id_col} AS asset", "alimentador_id AS asset_feeder"
    )
    return records.join(assets, col(foreign_key_col) == col("asset"), "left").select(
        col(record_id_col).alias("record_id"),
        *FEEDER_KEY,
        "fonte_sistema",
        *assets.columns,
    )


def _is_distinct_from(left: str, right: str) -> Column:
    return ~equal_null(left, right)
