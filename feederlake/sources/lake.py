"""The data lake's medallion layers: raw (bronze), curated (silver) and KPIs (gold)."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from feederlake.schemas import ALARMS, EVENTS, READINGS, Feed
from feederlake.session import new_workspace_path
from feederlake.sources.files import Location
from feederlake.sources.tables import DerivedTable, FileTable

LAYERS = ("bronze", "silver", "gold")
# Default catalog schema for each layer.
DEFAULT_SCHEMAS = {layer: layer for layer in LAYERS}

# Stored table names.
RAW_TABLES = {
    EVENTS: "eventos_rede_raw",
    READINGS: "leituras_medidor_raw",
    ALARMS: "alarmes_raw",
}
CURATED_EVENTS_TABLE = "eventos_rede_enriquecido"
CURATED_READINGS_TABLE = "leituras_medidor_norm"
CONTINUITY_TABLE = "kpi_dec_fec_mensal"
HEALTH_TABLE = "saude_ativo_alimentador"
LOSSES_TABLE = "perdas_comerciais_regional"

RAW_PARTITION_COLUMNS = ("_ano", "_mes", "_dia", "subestacao_id")
# Layer and partition columns for each derived table.
_DERIVED_TABLE_LAYOUTS = {
    CURATED_EVENTS_TABLE: ("silver", ("_ano", "_mes", "regional")),
    CURATED_READINGS_TABLE: ("silver", ("_ano", "_mes", "subestacao_id")),
    CONTINUITY_TABLE: ("gold", ("ano", "mes", "regional")),
    HEALTH_TABLE: ("gold", ("regional", "classificacao_saude")),
    LOSSES_TABLE: ("gold", ("regional", "nivel_risco_perda")),
}
# Tables whose query plans already cluster rows by storage partition.
_PREPARTITIONED_TABLES = {CURATED_EVENTS_TABLE, CURATED_READINGS_TABLE}


class Lake:
    """The data lake tables for one distribution network, stored under a single root directory."""

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        file_format: str = "parquet",
        schemas: Mapping[str, str] | None = None,
    ):
        """Open the lake at `root`, defaulting to a new path under the checkpoint directory.

        `schemas` maps layers to catalog schemas. Only tables in those layers are registered.
        """
        self.spark = spark
        self.file_format = file_format
        self.schemas = schemas or {}
        self.root = Location(spark, root or new_workspace_path(spark, "lake"))
        self.derived = {
            name: DerivedTable(
                self.root / layer / name,
                partition_cols,
                file_format,
                self._named(layer, name),
                gather=name not in _PREPARTITIONED_TABLES,
            )
            for name, (layer, partition_cols) in _DERIVED_TABLE_LAYOUTS.items()
        }
        self.events, self.readings = (
            self.derived[CURATED_EVENTS_TABLE],
            self.derived[CURATED_READINGS_TABLE],
        )
        self.continuity = self.derived[CONTINUITY_TABLE]
        self.health, self.losses = (
            self.derived[HEALTH_TABLE],
            self.derived[LOSSES_TABLE],
        )

    def ensure_layers(self) -> list[str]:
        """Create any missing layer directories and catalog schemas, and return the layer paths."""
        for schema in self.schemas.values():
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
        layer_dirs = [self.root / layer for layer in LAYERS]
        for layer_dir in layer_dirs:
            layer_dir.make_folder()
        return [layer_dir.path for layer_dir in layer_dirs]

    def raw(self, feed: Feed) -> FileTable:
        """Return the feed's raw table, which stores every decoded message with lineage columns."""
        table_dir = self.root / "bronze" / RAW_TABLES[feed]
        return FileTable(
            table_dir, feed.raw_fields, RAW_PARTITION_COLUMNS, self.file_format
        )

    def tables(self) -> dict[str, FileTable | DerivedTable]:
        """Return the tables of all three layers by name, including those not yet created."""
        return {
            name: self.raw(feed) for feed, name in RAW_TABLES.items()
        } | self.derived

    def register(self, *table_names: str) -> None:
        """Register or refresh the given tables in the catalog, defaulting to all tables.

        Derived tables register themselves whenever they change. Call this to pick up new raw table
        partitions or to repopulate a session-scoped catalog.
        """
        self.ensure_layers()
        for name in table_names or self.tables():
            layer, _ = _DERIVED_TABLE_LAYOUTS.get(
                name, ("bronze", RAW_PARTITION_COLUMNS)
            )
            if layer in self.schemas and self.tables()[name].exists():
                self.tables()[name].register(self._named(layer, name))

    def progress(self, stream_name: str) -> Location:
        """Return the checkpoint location for the given stream."""
        return self.root / "progress" / stream_name

    def live(self, monitor_name: str) -> Location:
        """Return the directory that stores the given monitor's tables."""
        return self.root / "live" / monitor_name

    def _named(self, layer: str, table_name: str) -> str | None:
        return f"{self.schemas[layer]}.{table_name}" if layer in self.schemas else None
