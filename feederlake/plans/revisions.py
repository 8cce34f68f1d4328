"""Incremental updates to the curated tables.

A load contains new, late-arriving and corrected raw rows. It also affects records with other ids:
an outage end sets the duration of earlier starts, and a reading changes the next delta and its peer
group's baseline. These plans identify the affected rows from a few columns of the stored table,
shuffle only those rows, and recompute them with the same result as a full rebuild.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_micros,
    xxhash64,
)

from feederlake.functions.basics import fill_null, build_struct
from feederlake.functions.times import time_bucket_index
from feederlake.operators.joins import semi_join, null_safe_join, union_keys, anti_join
from feederlake.operators.lookups import KeyBloomFilter, KeySet, materialize_lookup
from feederlake.plans import events as event_plans
from feederlake.plans import readings as reading_plans
from feederlake.plans.readings import PEER_KEY
from feederlake.policy import DEFAULT_POLICY, Policy
from feederlake.schemas import (
    EVENTS,
    LOAD_ORDER,
    OUTAGE_END,
    OUTAGE_START,
    READINGS,
    Feed,
)
from feederlake.session import materialize

_FEEDER_ID_KEY = ["alimentador_id"]
_METER_KEY = ["medidor_id"]
_READING_KEY = ["leitura_id"]


def build_event_upserts(
    curated: DataFrame,
    load: DataFrame,
    substations: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the curated rows to upsert: new or updated events, and starts whose duration changes."""
    scope_cols = ["alimentador_id", "tipo_evento", "ts_evento"]
    upserts, change_scope = _resolve_upsert_conflicts(
        curated, event_plans.deduplicate_full_events(load), EVENTS, scope_cols
    )
    nearby_events = anti_join(
        _find_nearby_outage_events(curated, change_scope, policy),
        upserts,
        ["evento_id"],
    )
    duration = struct("duracao_interrupcao_min")
    candidates = upserts.unionByName(
        nearby_events.select(*upserts.columns, duration.alias("stored")),
        allowMissingColumns=True,
    )
    recomputed = event_plans.with_durations(candidates, policy)
    changed = recomputed.filter(~col("stored").eqNullSafe(duration))
    return materialize(event_plans.classify_events(changed, substations, policy))


def build_reading_upserts(
    curated: DataFrame, load: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the peer groups in which a meter's series changes, and their full updated curated rows.

    Deltas are recomputed from each meter's earliest change onward. All other rows in those groups
    are rescored without being shuffled.
    """
    scope_cols = [*_METER_KEY, *PEER_KEY, "ts_leitura"]
    upserts, change_scope = _resolve_upsert_conflicts(
        curated, reading_plans.deduplicate_full_readings(load), READINGS, scope_cols
    )
    spans = _find_changed_spans(curated, change_scope)
    changed_meter_readings = _with_changed_span(curated, spans).filter(
        isnotnull("_changed")
    )
    affected_groups = materialize(
        union_keys(PEER_KEY, change_scope, changed_meter_readings)
    )
    group_readings = _with_changed_span(
        KeySet(affected_groups, PEER_KEY).having(curated), spans
    )

    needs_recompute = fill_null(_reading_time_sort_key() >= col("_changed"), False)
    recent = group_readings.filter(
        _reading_time_sort_key() >= coalesce("_before", "_changed")
    )
    recent = recent.select(*upserts.columns, needs_recompute.alias("_redone"))
    incoming = upserts.withColumn("_redone", lit(True))
    possible_matches, unmatched = KeyBloomFilter(upserts, _READING_KEY).split(recent)
    series = unmatched.union(anti_join(possible_matches, upserts, _READING_KEY)).union(
        incoming
    )
    with_deltas = reading_plans.with_deltas_by_substation(
        series, census=recent.union(incoming)
    )

    columns = [*upserts.columns, *reading_plans.DELTA_COLUMNS]
    unchanged = group_readings.filter(~needs_recompute)
    recomputed = with_deltas.filter("_redone")
    scored = reading_plans.with_scores(
        unchanged.select(*columns).union(recomputed.select(*columns))
    )
    return affected_groups, reading_plans.finalize_curated_readings(scored)


def find_affected_feeders(
    raw_events: DataFrame,
    event_load: DataFrame,
    raw_readings: DataFrame,
    reading_load: DataFrame,
) -> DataFrame:
    """Return the feeders whose indicators the loads can change.

    The raw inputs must contain all raw rows, including the loads. Unlike curated rows, raw rows
    still show the feeder that a record belonged to before it was corrected.
    """
    events = _filter_by_load_keys(raw_events, event_load, ["evento_id"])
    readings = _filter_by_load_keys(raw_readings, reading_load, _READING_KEY)
    meters = materialize(readings.select(*_METER_KEY).distinct())
    meter_feeders = raw_readings.select(*_METER_KEY, *_FEEDER_ID_KEY).distinct()
    return materialize(
        union_keys(_FEEDER_ID_KEY, events, semi_join(meter_feeders, meters, _METER_KEY))
    )


def _filter_by_load_keys(
    stored: DataFrame, load: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Semi-join with the load, using a Bloom filter to drop most non-matches before the shuffle."""
    return semi_join(KeyBloomFilter(load, key).candidates(stored), load, key)


def _reading_time_sort_key() -> Column:
    """Return the reading time in epoch microseconds. Nulls sort first, as in a meter's series."""
    return fill_null(unix_micros("ts_leitura"), -(2**63))


def _find_changed_spans(curated: DataFrame, change_scope: DataFrame) -> DataFrame:
    """Return each meter's first change time (`_changed`) and preceding stored time (`_before`).

    Meters are keyed by hash to keep the lookup table small. On a hash collision, both meters get
    the earlier timestamps.
    """
    meter_hash = xxhash64(*_METER_KEY).alias("_span")
    first_changes = materialize_lookup(
        change_scope.groupBy(meter_hash).agg(
            F.min(_reading_time_sort_key()).alias("_changed")
        )
    )
    prior_readings = _with_changed_span(curated, first_changes).filter(
        _reading_time_sort_key() < col("_changed")
    )
    previous_times = prior_readings.groupBy(*_METER_KEY).agg(
        F.max(_reading_time_sort_key()).alias("_before")
    )
    bounds = first_changes.unionByName(
        previous_times.select(meter_hash, "_before"), allowMissingColumns=True
    )
    min_bounds = (F.min(name).alias(name) for name in ("_changed", "_before"))
    return materialize_lookup(bounds.groupBy("_span").agg(*min_bounds))


def _with_changed_span(readings: DataFrame, spans: DataFrame) -> DataFrame:
    return readings.join(spans, xxhash64(*_METER_KEY) == col("_span"), "left").drop(
        "_span"
    )


def _resolve_upsert_conflicts(
    curated: DataFrame, incoming: DataFrame, feed: Feed, scope_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of a deduplicated load that are new or supersede the stored row for their id.

    Also return the `scope_cols` values of those rows and of the stored rows that they replace.
    """
    key = [feed.id_field]
    load_order = struct(*LOAD_ORDER)
    stored_version = build_struct(loaded=load_order, place=struct(*scope_cols)).alias(
        "rival"
    )
    existing = materialize(
        KeyBloomFilter(incoming, key).candidates(curated.select(*key, stored_version))
    )
    possible_matches, unmatched = KeyBloomFilter(existing, key).split(incoming)
    should_upsert = isnull("rival") | (load_order > col("rival.loaded"))
    upserts = null_safe_join(possible_matches, existing, key).filter(should_upsert)
    upserts = materialize(upserts.unionByName(unmatched, allowMissingColumns=True))
    scope_values = array_compact(array(struct(*scope_cols), "rival.place"))
    return upserts.drop("rival"), upserts.select(inline(scope_values))


def _find_nearby_outage_events(
    curated: DataFrame, change_scope: DataFrame, policy: Policy
) -> DataFrame:
    """Return stored starts that a changed end may close, and ends that may pair with them or with a
    changed start. Time buckets equal the maximum outage duration, so a pair spans at most two.
    """
    is_start_or_end = col("tipo_evento").isin(OUTAGE_START, OUTAGE_END)
    bucket = time_bucket_index(col("ts_evento"), policy.max_outage_seconds)
    nearby_buckets = [
        build_struct(tipo_evento=event_type, slot=bucket + offset)
        for event_type, offsets in ((OUTAGE_START, (-1, 0)), (OUTAGE_END, (-1, 0, 1)))
        for offset in offsets
    ]
    lookup_keys = change_scope.filter(is_start_or_end).select(
        "alimentador_id", inline(array(*nearby_buckets))
    )
    stored = curated.filter(is_start_or_end).withColumn("slot", bucket)
    return _filter_by_load_keys(stored, lookup_keys.dropna(), lookup_keys.columns)
