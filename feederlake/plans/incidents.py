"""Spatiotemporal clustering of outages into incidents, such as a storm crossing a region."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    floor,
    lit,
    xxhash64,
)

from feederlake.functions.events import is_outage
from feederlake.functions.times import is_at_most_after, time_bucket_index
from feederlake.operators.components import connected_components
from feederlake.operators.joins import null_safe_join
from feederlake.session import materialize

_AXES = ("slot", "north", "east")
_TILE_WIDTH = 128


def cluster_outage_incidents(
    events: DataFrame,
    equipment: DataFrame,
    cells_per_degree: int = 20,
    max_gap_seconds: int = 1800,
) -> DataFrame:
    """Assign each geolocated outage to an incident, identified by its minimum event id.

    Two outages are connected if their devices are in the same or adjacent grid cells and they start
    within `max_gap_seconds` of each other. Outages in the same cell and time bucket are all
    connected, so they are grouped into one block. This avoids a pairwise self-join of outages:
    each block has at most 26 neighbours regardless of outage density.
    """
    equipment_cells = equipment.select(
        col("id").alias("equipamento_id"),
        floor(col("latitude") * cells_per_degree).alias("north"),
        floor(col("longitude") * cells_per_degree).alias("east"),
    ).dropna()
    outages = materialize(
        events.filter(is_outage())
        .dropna(subset=["evento_id", "ts_evento"])
        .join(equipment_cells, "equipamento_id")
        .withColumn("slot", time_bucket_index(col("ts_evento"), max_gap_seconds))
        .select("evento_id", "alimentador_id", "ts_evento", *_AXES)
    )
    blocks = outages.groupBy(*_AXES).agg(
        F.min("ts_evento").alias("first"), F.max("ts_evento").alias("last")
    )
    components = connected_components(
        materialize(_build_block_edges(blocks, max_gap_seconds)), tile=["tile"]
    )
    members = null_safe_join(
        outages.withColumn("node", concat_ws(",", *_AXES)), components, ["node"]
    )
    members = members.withColumn("component", coalesce("component", "node"))
    members = materialize(
        members.select("evento_id", "alimentador_id", "ts_evento", "component")
    )
    incidents = members.groupBy("component").agg(
        F.min("evento_id").alias("incident_id"),
        F.min("ts_evento").alias("incident_start"),
        count("*").alias("incident_outages"),
        count_distinct("alimentador_id").alias("incident_feeders"),
    )
    labelled = null_safe_join(
        members.select("evento_id", "component"), incidents, ["component"]
    )
    return labelled.drop("component")


def _build_block_edges(blocks: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Build edges between adjacent blocks whose closest outages are within `max_gap_seconds`."""
    forward_offsets = [
        offset
        for offset in product((-1, 0, 1), repeat=len(_AXES))
        if offset > (0, 0, 0)
    ]
    node_id = concat_ws(",", *_AXES)
    tile_id = xxhash64(*(floor(col(axis) / _TILE_WIDTH) for axis in _AXES))
    candidates = blocks.withColumn(
        "step", explode(lit([list(offset) for offset in forward_offsets]))
    ).select(
        node_id.alias("src"),
        tile_id.alias("tile"),
        "last",
        *(
            (col(axis) + col("step")[index]).alias(axis)
            for index, axis in enumerate(_AXES)
        ),
    )
    return (
        candidates.join(
            blocks.select(*_AXES, node_id.alias("dst"), "first"), list(_AXES)
        )
        .filter(is_at_most_after(col("first"), col("last"), max_gap_seconds))
        .select("src", "dst", "tile")
    )
