"""Partitioned tables in any Spark file format, supporting appends and full overwrites.

Data files are never modified or deleted here, so a failed job cannot corrupt a table.
"""

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from feederlake.operators.lookups import KeySet
from feederlake.schemas import Fields, to_ddl
from feederlake.session import parquet_options, concurrent_file_writers
from feederlake.sources.files import Location

# Not every string is a valid partition value: empty strings are read back as null, and long ones
# fail the write. Such values share a placeholder partition and are preserved in a separate column.
_INVALID_PARTITION_PLACEHOLDER = "__UNFIT_TEXT__"
_VALID_PARTITION_PATTERN = r"^(?!__)\P{Cntrl}{1,50}\z"

# A merge compacts the table if it averages both too many files per partition and too few rows per
# file.
_MAX_FILES_PER_PARTITION = 32
_MIN_ROWS_PER_FILE = 10_000


@dataclass(frozen=True)
class FileTable:
    """A directory of partitioned files with an explicit schema, readable by any Spark job."""

    folder: Location
    fields: Fields
    partition_by: Sequence[str]
    file_format: str = "parquet"

    def exists(self) -> bool:
        """Return whether the table has been written to."""
        return self.folder.exists()

    def append(self, df: DataFrame, piece: Column | str) -> None:
        """Append rows, using `piece` as a salt to split skewed partitions across files."""
        num_partitions = int(self.folder.spark.conf.get("spark.sql.shuffle.partitions"))
        self.write(df.repartition(num_partitions, *self.partition_by, piece))

    def write(self, df: DataFrame) -> None:
        """Append rows without a shuffle, writing one file per task and partition."""
        is_invalid = {
            name: ~col(name).rlike(_VALID_PARTITION_PATTERN) for name in self._texts
        }
        columns = {
            f"_unfit_{name}": when(is_invalid[name], col(name)) for name in is_invalid
        }
        columns |= {
            name: when(is_invalid[name], _INVALID_PARTITION_PLACEHOLDER).otherwise(
                col(name)
            )
            for name in is_invalid
        }
        # A unique attempt ID prevents this write from committing files that a killed job left in
        # the table's staging directory.
        attempt_options = {
            "mapreduce.job.application.attempt.id": str(uuid.uuid4().int % 2**31)
        }
        writer = (
            df.select(*self.fields)
            .withColumns(columns)
            .write.options(**attempt_options)
        )
        if self.file_format == "parquet":
            writer = writer.options(**parquet_options(df.sparkSession))
        with concurrent_file_writers(df.sparkSession):
            writer.save(
                self.folder.path, self.file_format, "append", list(self.partition_by)
            )

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the current rows, with support for partition pruning.

        If given, `partitions` limits file listing to those values of the first partition column.
        """
        spark, folders = self.folder.spark, [self.folder]
        if partitions is not None:
            folders = [
                self.folder / f"{self.partition_by[0]}={value}" for value in partitions
            ]
        if not (paths := [folder.path for folder in folders if folder.exists()]):
            null_exprs = (
                f"CAST(NULL AS {dtype}) AS {name}"
                for name, dtype in self.fields.items()
            )
            return spark.range(1).selectExpr(*null_exprs).limit(0)
        df = spark.read.load(
            paths,
            self.file_format,
            to_ddl(self._stored_fields),
            basePath=self.folder.path,
        )
        dfs = [
            df.filter(predicate).selectExpr(*exprs)
            for predicate, exprs in self._selections()
        ]
        return reduce(DataFrame.union, dfs)

    def register(self, name: str) -> None:
        """Register an external table in the Spark catalog, replacing any entry with that name.

        If there are invalid partition values, `name` is a view over the external table that
        restores the original values and still supports partition pruning.
        """
        spark = self.folder.spark
        selections = self._selections()
        needs_view = len(selections) > 1
        staging_table = f"{name}_{uuid.uuid4().hex}"
        base_table = f"{name}_files"
        existing_tables = {
            table_name: spark.catalog.getTable(table_name).tableType
            for table_name in (name, base_table)
            if spark.catalog.tableExists(table_name)
        }
        if "MANAGED" in existing_tables.values():
            raise FileExistsError(
                f"Replacing the managed table {name} would delete its data"
            )

        spark.sql(
            f"CREATE TABLE {staging_table} ({to_ddl(self._stored_fields if needs_view else self.fields)}) "
            f"USING {self.file_format} PARTITIONED BY ({', '.join(self.partition_by)}) "
            f"LOCATION {self.folder.address()!r}"
        )
        spark.catalog.recoverPartitions(staging_table)
        for table_name, table_type in existing_tables.items():
            spark.sql(
                f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {table_name}"
            )
        spark.sql(
            f"ALTER TABLE {staging_table} RENAME TO {base_table if needs_view else name}"
        )
        if needs_view:
            queries = (
                f"SELECT {', '.join(exprs)} FROM {base_table} WHERE {predicate}"
                for predicate, exprs in selections
            )
            spark.sql(f"CREATE VIEW {name} AS {' UNION ALL '.join(queries)}")

    @property
    def _texts(self) -> list[str]:
        return [name for name in self.partition_by if self.fields[name] == "string"]

    @property
    def _stored_fields(self) -> Fields:
        return {**self.fields, **{f"_unfit_{name}": "string" for name in self._texts}}

    def _selections(self) -> list[tuple[str, list[str]]]:
        """Return (predicate, projection) pairs for regular and any placeholder partitions."""
        patterns = (
            "*/" * self.partition_by.index(name)
            + f"{name}={_INVALID_PARTITION_PLACEHOLDER}"
            for name in self._texts
        )
        if not any(map(self.folder.holds, patterns)):
            return [("true", list(self.fields))]
        is_placeholder = " OR ".join(
            f"{name} <=> '{_INVALID_PARTITION_PLACEHOLDER}'" for name in self._texts
        )
        restore_exprs = {
            name: f"coalesce(_unfit_{name}, {name}) AS {name}" for name in self._texts
        }
        return [
            (f"NOT ({is_placeholder})", list(self.fields)),
            (is_placeholder, [restore_exprs.get(name, name) for name in self.fields]),
        ]


@dataclass(frozen=True)
class DerivedTable:
    """A table derived from raw batches and updated atomically.

    Each update writes a new snapshot directory and then swaps the pointer file that identifies the
    current snapshot. If the table has a `name`, its Spark catalog entry is updated too. Rows are
    first rebalanced by the partition columns; disable `gather` when there are very few partitions
    or the input is already clustered by them.
    """

    folder: Location
    partition_by: Sequence[str]
    file_format: str = "parquet"
    name: str | None = None
    gather: bool = True

    def exists(self) -> bool:
        """Return whether the table has been built."""
        return self._pointer.exists()

    def current(self) -> FileTable:
        """Return the current snapshot, which is immutable and unaffected by later updates."""
        pointer = self._pointer.read_json()
        if pointer is None:
            raise FileNotFoundError(
                f"The table {self.folder.path} has not been built yet"
            )
        return self._files(**pointer)

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self.current().read()

    def register(self, name: str) -> None:
        """Register the current snapshot in the Spark catalog."""
        self.current().register(name)

    def replace(self, df: DataFrame, batches: DataFrame | None = None) -> None:
        """Overwrite the data and schema. `batches` records the raw batches `df` derives from."""
        self._switch(self._gathered(df), batches)

    def merge(
        self,
        updates_df: DataFrame,
        key_columns: Sequence[str],
        scope_df: DataFrame | None = None,
        batches: DataFrame | None = None,
    ) -> None:
        """Replace existing rows whose key is in `scope_df` (null-safe match) with `updates_df`.

        The scope defaults to `updates_df`, making this an upsert; a wider scope also deletes rows.
        Other rows are copied without rebalancing, unless earlier merges left many small files.
        """
        existing_df = self.read()
        unchanged_df = KeySet(
            updates_df if scope_df is None else scope_df, key_columns
        ).lacking(existing_df)
        if _is_fragmented(existing_df):
            self._switch(
                unchanged_df.unionByName(updates_df).hint(
                    "rebalance", *self.partition_by
                ),
                batches,
            )
            return
        self._switch(unchanged_df.unionByName(self._gathered(updates_df)), batches)

    @property
    def _pointer(self) -> Location:
        return self.folder / "_current.json"

    def _files(self, location: str, fields: Fields) -> FileTable:
        return FileTable(
            self.folder / location, fields, self.partition_by, self.file_format
        )

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance if `gather` is set, to avoid small files while splitting skewed partitions."""
        return df.hint("rebalance", *self.partition_by) if self.gather else df

    def _switch(self, df: DataFrame, batches: DataFrame | None) -> None:
        pointer = {"location": uuid.uuid4().hex, "fields": dict(df.dtypes)}
        snapshot = self._files(**pointer)
        snapshot.write(df)
        if batches is not None:
            get_processed_batches_table(snapshot).write(batches)
        if self.name:
            snapshot.register(self.name)
        self._pointer.write_json(pointer)


def _is_fragmented(df: DataFrame) -> bool:
    files = df.inputFiles()
    partition_dirs = {path.rpartition("/")[0] for path in files}
    return len(files) > _MAX_FILES_PER_PARTITION * len(
        partition_dirs
    ) and df.count() < _MIN_ROWS_PER_FILE * len(files)


def get_processed_batches_table(table: FileTable) -> FileTable:
    """Return a derived table's log of processed raw batches, stored in a hidden subdirectory."""
    fields = {
        "kind": "string",
        "_ingest_timestamp": "timestamp",
        "_batch_id": "bigint",
        "size": "bigint",
    }
    return FileTable(table.folder / "_batches" / "list", fields, ())
