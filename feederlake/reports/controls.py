"""Control totals computed from the stored tables to validate the output of a run or merge."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    count,
    count_if,
    equal_null,
    isnull,
    lit,
    struct,
    when,
)

from feederlake.functions.basics import fill_null
from feederlake.functions.numeric import exact_sum
from feederlake.operators.joins import null_safe_join
from feederlake.operators.lookups import KeyBloomFilter
from feederlake.operators.profiles import union_with_label
from feederlake.schemas import EVENTS, FEEDER_KEY, FEEDER_MONTH_KEY, READINGS, Feed
from feederlake.sources import lake as names
from feederlake.sources.lake import RAW_PARTITION_COLUMNS, RAW_TABLES, Lake
from feederlake.sources.tables import DerivedTable

# The column that is summed as each table's control total.
CONTROL_COLUMNS = {
    RAW_TABLES[EVENTS]: "clientes_afetados",
    RAW_TABLES[READINGS]: "kwh_ativo",
    names.CURATED_EVENTS_TABLE: "score_criticidade",
    names.CURATED_READINGS_TABLE: "score_fraude",
    names.CONTINUITY_TABLE: "dec_horas",
    names.HEALTH_TABLE: "indice_saude",
    names.LOSSES_TABLE: "total_perda_estimada_rs",
}
# The primary key columns of each derived table.
TABLE_KEYS = {
    names.CURATED_EVENTS_TABLE: [EVENTS.id_field],
    names.CURATED_READINGS_TABLE: [READINGS.id_field],
    names.CONTINUITY_TABLE: FEEDER_MONTH_KEY,
    names.HEALTH_TABLE: FEEDER_KEY,
    names.LOSSES_TABLE: FEEDER_KEY,
}


def _row_count() -> Column:
    return count("*").alias("row_count")


def _control_total(table_name: str) -> Column:
    return fill_null(exact_sum(CONTROL_COLUMNS[table_name]), 0).alias("control_total")


def table_totals(lake: Lake) -> DataFrame:
    """Return the row count and control total for each of the seven tables."""
    tables = {name: lake.tables()[name].read() for name in CONTROL_COLUMNS}
    totals = {
        name: df.agg(_row_count(), _control_total(name)) for name, df in tables.items()
    }
    return union_with_label("table_name", totals)


def refresh_totals(before: Mapping[str, DataFrame], lake: Lake) -> DataFrame:
    """Compare derived table totals across a refresh and count inserted and deleted keys."""

    def compare_totals(name: str) -> DataFrame:
        key = TABLE_KEYS[name]
        control_column = col(CONTROL_COLUMNS[name])
        current = (
            lake.derived[name]
            .read()
            .select(*key, lit(1).alias("new"), control_column.alias("new_value"))
        )
        previous = before[name].select(
            *key, lit(1).alias("old"), control_column.alias("old_value")
        )
        return null_safe_join(current, previous, key, "full").agg(
            count("new").alias("row_count"),
            fill_null(exact_sum("new_value"), 0).alias("control_total"),
            count("old").alias("previous_row_count"),
            fill_null(exact_sum("old_value"), 0).alias("previous_control_total"),
            count_if(isnull("old")).alias("inserted_rows"),
            count_if(isnull("new")).alias("deleted_rows"),
        )

    return union_with_label(
        "table_name", {name: compare_totals(name) for name in before}
    )


def raw_partition_counts(
    lake: Lake, feeds: Sequence[Feed] = (EVENTS, READINGS)
) -> DataFrame:
    """Count rows and null IDs in each partition of the raw tables."""

    def count_rows(feed: Feed) -> DataFrame:
        null_id_count = count_if(isnull(feed.id_field)).alias("rows_without_id")
        return (
            lake.raw(feed)
            .read()
            .groupBy(*RAW_PARTITION_COLUMNS)
            .agg(_row_count(), null_id_count)
        )

    return union_with_label(
        "table_name", {RAW_TABLES[feed]: count_rows(feed) for feed in feeds}
    )


def count_copies_per_offset(
    raw: DataFrame, payload_columns: Sequence[str]
) -> DataFrame:
    """Count stored rows per Kafka partition and offset, keeping the message's `payload_columns`."""
    payload_aggs = (any_value(name).alias(name) for name in payload_columns)
    by_offset = raw.groupBy("_kafka_partition", "_kafka_offset")
    return by_offset.agg(count("*").alias("copies"), *payload_aggs)


def with_raw_row_counts(curated: DataFrame, raw: DataFrame, feed: Feed) -> DataFrame:
    """Add `raw_copies`, the number of raw rows that share each curated row's ID."""
    raw_counts = raw.groupBy(feed.id_field).agg(count("*").alias("raw_copies"))
    return null_safe_join(curated, raw_counts, [feed.id_field])


def curated_partition_totals(
    lake: Lake, raw_tables: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Return each curated partition's row count, matching raw row count and control total."""

    def compute_totals(name: str, table: DerivedTable, feed: Feed) -> DataFrame:
        *period_columns, location_column = table.partition_by
        return (
            with_raw_row_counts(table.read(), raw_tables[feed], feed)
            .groupBy(*period_columns, col(location_column).alias("place"))
            .agg(
                _row_count(),
                F.sum("raw_copies").alias("raw_rows"),
                _control_total(name),
            )
        )

    totals = {
        names.CURATED_EVENTS_TABLE: compute_totals(
            names.CURATED_EVENTS_TABLE, lake.events, EVENTS
        ),
        names.CURATED_READINGS_TABLE: compute_totals(
            names.CURATED_READINGS_TABLE, lake.readings, READINGS
        ),
    }
    return union_with_label("table_name", totals)


def indicator_region_totals(lake: Lake) -> DataFrame:
    """Return each indicator table's row count, control total and alert count by region."""
    tables = {
        names.CONTINUITY_TABLE: (lake.continuity, col("violacao_alguma")),
        names.HEALTH_TABLE: (lake.health, col("classificacao_saude") == "CRITICO"),
        names.LOSSES_TABLE: (lake.losses, col("nivel_risco_perda") == "CRITICO"),
    }
    totals = {
        name: table.read()
        .groupBy("regional")
        .agg(_row_count(), _control_total(name), count_if(is_alert).alias("alert_rows"))
        for name, (table, is_alert) in tables.items()
    }
    return union_with_label("table_name", totals)


def merge_outcomes(
    before: DataFrame, after: DataFrame, batch: DataFrame, feed: Feed
) -> DataFrame:
    """Add an `outcome` column to a merged curated table: "inserted", "replaced" or "existing".

    Only rows that pass a Bloom filter of the batch's IDs are compared; the others are "existing".
    """
    key = [feed.id_field]
    bloom_filter = KeyBloomFilter(batch, key)
    candidates, unmatched = bloom_filter.split(after)
    existing_keys = bloom_filter.candidates(before).select(
        *key, lit(True).alias("was_stored")
    )
    batch_keys = batch.select(*key).distinct().withColumn("loaded", lit(True))
    outcome = when(isnull("loaded"), "existing").when(col("was_stored"), "replaced")
    joined = null_safe_join(
        null_safe_join(candidates, existing_keys, key), batch_keys, key
    )
    joined = joined.select(
        *after.columns, outcome.otherwise("inserted").alias("outcome")
    )
    return joined.union(unmatched.withColumn("outcome", lit("existing")))


def event_merge_outcomes(
    before: DataFrame, after: DataFrame, batch: DataFrame
) -> DataFrame:
    """Apply `merge_outcomes` to events, splitting "existing" into "recomputed" and "kept".

    An existing event is "recomputed" if its duration changed. `previous` holds the pre-merge row.
    """
    key = [EVENTS.id_field]
    same_duration = equal_null(
        "duracao_interrupcao_min", "previous.duracao_interrupcao_min"
    )
    outcome = when(col("outcome") != "existing", col("outcome")).when(
        same_duration, "kept"
    )
    previous = before.select(*key, struct("*").alias("previous"))
    joined = null_safe_join(merge_outcomes(before, after, batch, EVENTS), previous, key)
    return joined.withColumn("outcome", outcome.otherwise("recomputed"))


def restated_continuity(before: DataFrame, after: DataFrame) -> DataFrame:
    """Join the merged continuity table to the previously published DEC and FEC values."""
    previous = before.select(
        *FEEDER_MONTH_KEY,
        lit(False).alias("is_new"),
        col("dec_horas").alias("previous_dec_horas"),
        col("fec_vezes").alias("previous_fec_vezes"),
    )
    current = after.select(
        *FEEDER_MONTH_KEY,
        "num_interrupcoes",
        "total_clientes_conjunto",
        "dec_horas",
        "fec_vezes",
        "semaforo_dec",
        "violacao_alguma",
    )
    return null_safe_join(current, previous, FEEDER_MONTH_KEY).fillna(True, "is_new")


def reclassified_feeders(
    before: DataFrame, after: DataFrame, metric: str, band: str
) -> DataFrame:
    """Return the `metric` and `band` columns of a feeder table before and after a merge."""
    current = after.selectExpr(*FEEDER_KEY, f"{metric} AS figure", f"{band} AS band")
    previous = before.selectExpr(
        *FEEDER_KEY, f"{metric} AS previous_figure", f"{band} AS previous_band"
    )
    return null_safe_join(current, previous, FEEDER_KEY)
