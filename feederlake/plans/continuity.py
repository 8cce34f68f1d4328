"""Continuity of supply: monthly outage hours (DEC) and outage frequency (FEC) per customer."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    exp,
    inline,
    isnotnull,
    isnull,
    lit,
    log,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from feederlake.functions.basics import (
    any_of,
    bucket_by_lower_bound,
    first_match,
    lookup,
    fill_null,
)
from feederlake.functions.events import is_outage
from feederlake.functions.numeric import to_decimal, exact_mean, rounded_ratio
from feederlake.functions.times import utc_date, year_and_month
from feederlake.operators.joins import as_of_join, null_safe_join
from feederlake.plans.events import timed_events
from feederlake.policy import (
    AREA_FEEDER_CODES,
    DEFAULT_POLICY,
    DEFAULT_AREA_TYPE,
    TRAFFIC_LIGHTS,
    Policy,
)
from feederlake.schemas import FEEDER_KEY, FEEDER_MONTH_KEY, LAYOUT_VERSION, OUTAGE_END
from feederlake.session import materialize

CONTINUITY_COLUMNS = (
    *FEEDER_MONTH_KEY,
    "tipo_area",
    "num_interrupcoes",
    "duracao_media_horas",
    "duracao_max_horas",
    "interrupcoes_climaticas",
    "score_criticidade_medio",
    "total_clientes_conjunto",
    "dec_horas",
    "dec_minutos",
    "fec_vezes",
    "limite_dec_horas",
    "limite_fec_vezes",
    "pct_limite_dec",
    "pct_limite_fec",
    "violacao_dec",
    "violacao_fec",
    "violacao_alguma",
    "semaforo_dec",
    "semaforo_fec",
    "versao_gold",
)

# Maps each indicator's short name to its column.
_INDICATORS = {"dec": "dec_horas", "fec": "fec_vezes"}


def monthly_continuity(
    events: DataFrame, readings: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute monthly DEC and FEC per feeder over its metered customers and check the limits."""
    return continuity_for_base(events, count_customers_per_feeder(readings), policy)


def count_customers_per_feeder(readings: DataFrame) -> DataFrame:
    """Count the distinct metered customers on each feeder."""
    customer_count = count_distinct("cliente_id").alias("total_clientes_conjunto")
    return readings.groupBy("alimentador_id").agg(customer_count)


def continuity_for_base(
    events: DataFrame, feeder_customers: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute `monthly_continuity` from any counts with the `count_customers_per_feeder` schema."""
    totals = (
        _get_monthly_outages(events)
        .groupBy(*FEEDER_MONTH_KEY)
        .agg(
            *_outage_impact_aggs(),
            exact_mean("hours").alias("duracao_media_horas"),
            F.max("hours").alias("duracao_max_horas"),
            count_if("is_evento_climatico").alias("interrupcoes_climaticas"),
            exact_mean("score_criticidade").alias("score_criticidade_medio"),
        )
    )
    customer_count = fill_null("total_clientes_conjunto", policy.unmetered_customers)
    indicators = totals.join(feeder_customers, "alimentador_id", "left").withColumns(
        {
            "total_clientes_conjunto": customer_count,
            "tipo_area": area_type(col("alimentador_id")),
            **_dec_fec_columns(
                col("customer_hours"), col("customer_outages"), customer_count
            ),
        }
    )
    with_limits = indicators.withColumns(
        {
            "dec_minutos": F.round(col("dec_horas") * 60, 2),
            "limite_dec_horas": lookup(col("tipo_area"), policy.dec_limits).cast(
                "double"
            ),
            "limite_fec_vezes": lookup(col("tipo_area"), policy.fec_limits).cast(
                "double"
            ),
            "versao_gold": lit(LAYOUT_VERSION),
        }
    )
    return with_compliance(with_limits).selectExpr(*CONTINUITY_COLUMNS)


def area_type(feeder_id: Column) -> Column:
    """Derive a feeder's area type from the outlet number at the end of its ID."""
    cases = (
        (any_of(feeder_id.endswith(outlet) for outlet in outlets), area)
        for area, outlets in AREA_FEEDER_CODES.items()
    )
    return first_match(cases, DEFAULT_AREA_TYPE)


def with_compliance(indicators: DataFrame) -> DataFrame:
    """Add violation flags, percent-of-limit columns and traffic-light statuses.

    A value exactly at its limit has a red status but is not a violation.
    """
    limit_pct_cols = {
        f"pct_limite_{name}": F.round(try_divide(column, f"limite_{column}") * 100, 1)
        for name, column in _INDICATORS.items()
    }
    status_cols = {
        f"semaforo_{name}": bucket_by_lower_bound(
            col(f"pct_limite_{name}"), TRAFFIC_LIGHTS
        )
        for name in _INDICATORS
    }
    any_violation = {"violacao_alguma": col("violacao_dec") | col("violacao_fec")}
    return indicators.withColumns(limit_pct_cols | _violation_flags()).withColumns(
        status_cols | any_violation
    )


def continuity_on_served_customers(
    events: DataFrame, feeders: DataFrame, limits: DataFrame
) -> DataFrame:
    """Compute DEC and FEC from the feeder registry's customer counts and check the yearly limits.

    Only a few customers are metered, so the registry gives a more realistic denominator. Every
    feeder gets a row for each month with an outage in the network, zero-filled if it had none.
    """
    outages = _get_monthly_outages(events).filter(isnotnull("ts_evento"))
    totals = materialize(
        outages.groupBy("alimentador_id", "ano", "mes").agg(*_outage_impact_aggs())
    )
    months = totals.agg(collect_set(struct("ano", "mes"))).scalar()
    registry = feeders.selectExpr("id AS alimentador_id", "tipo_area", "num_clientes")
    feeder_months = registry.withColumn("months", months).select(
        *registry.columns, inline("months")
    )

    customer_count = when(col("num_clientes") > 0, col("num_clientes"))
    indicator_cols = _dec_fec_columns(
        fill_null("customer_hours", 0), fill_null("customer_outages", 0), customer_count
    )
    indicators = (
        feeder_months.join(totals, ["alimentador_id", "ano", "mes"], "left")
        .withColumns(
            {"num_interrupcoes": fill_null("num_interrupcoes", 0), **indicator_cols}
        )
        .drop("customer_hours", "customer_outages")
    )
    schedule = limits.withColumnRenamed("ano", "first_year")
    with_limits = as_of_join(
        indicators, schedule, "tipo_area", at=col("ano"), since="first_year"
    )
    return with_limits.withColumns(_violation_flags())


def trace_continuity(
    raw_events: DataFrame, readings: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Build an audit trail of each outage's contribution to DEC and FEC in `monthly_continuity`.

    Each row has the Kafka partition and offset of the retained message and its matching end event,
    plus the raw row count for its event ID. Contributions sum to the unrounded monthly figures.
    """
    events = timed_events(raw_events, policy)
    required_cols = (
        *FEEDER_KEY,
        "evento_id",
        "tipo_evento",
        "ts_evento",
        "clientes_afetados",
        "id_fim",
        "ts_fim",
    )
    events = materialize(
        events.select(
            *required_cols,
            "duracao_interrupcao_min",
            "_kafka_partition",
            "_kafka_offset",
        )
    )
    end_events = events.filter(col("tipo_evento") == OUTAGE_END).selectExpr(
        "evento_id AS id_fim",
        "ts_evento AS ts_fim",
        "_kafka_partition AS end_partition",
        "_kafka_offset AS end_offset",
    )
    raw_counts = raw_events.groupBy("evento_id").agg(count("*").alias("raw_rows"))
    outages = _get_monthly_outages(events)
    closed_outages = null_safe_join(
        outages.filter(isnotnull("ts_fim")), end_events, ["id_fim", "ts_fim"]
    )
    outages = closed_outages.unionByName(
        outages.filter(isnull("ts_fim")), allowMissingColumns=True
    )

    duration_source = (
        when(isnotnull("ts_fim"), "measured")
        .when(isnotnull("hours"), "estimated")
        .otherwise("none")
    )
    affected_count = col("clientes_afetados")
    customer_count = fill_null("total_clientes_conjunto", policy.unmetered_customers)
    return (
        null_safe_join(outages, raw_counts, ["evento_id"])
        .join(count_customers_per_feeder(readings), "alimentador_id", "left")
        .select(
            "evento_id",
            *FEEDER_MONTH_KEY,
            col("_kafka_partition").alias("source_partition"),
            col("_kafka_offset").alias("source_offset"),
            "raw_rows",
            duration_source.alias("duration_source"),
            "id_fim",
            "end_partition",
            "end_offset",
            try_divide(affected_count * col("hours"), customer_count).alias(
                "dec_share"
            ),
            try_divide(affected_count, customer_count).alias("fec_share"),
        )
    )


def flag_major_event_days(
    events: DataFrame, feeders: DataFrame, num_stddevs: float = 2.5
) -> DataFrame:
    """Compute network-wide daily outage minutes per served customer and flag major event days.

    Daily values are roughly log-normal, so a day is major if its logarithm is more than
    `num_stddevs` standard deviations above the mean (the IEEE 1366 beta method). These days are
    reported separately so that storms do not mask the trend. Days with no outage minutes are
    omitted.
    """
    customer_count = feeders.agg(F.sum("num_clientes")).scalar()
    customer_minutes = F.sum(
        col("clientes_afetados") * to_decimal("duracao_interrupcao_min")
    ).cast("double")
    daily_totals = (
        events.filter(is_outage() & isnotnull("ts_evento"))
        .groupBy(utc_date(col("ts_evento")).alias("day"))
        .agg(count("*").alias("outages"), customer_minutes.alias("customer_minutes"))
        .filter(col("customer_minutes") > 0)
        .withColumn("dec_minutos", try_divide("customer_minutes", customer_count))
    )
    # An unpartitioned window is safe here because there is only one row per day.
    global_window = Window.partitionBy()
    log_dec = log("dec_minutos")
    threshold = exp(
        avg(log_dec).over(global_window)
        + stddev_samp(log_dec).over(global_window) * num_stddevs
    )
    is_major = fill_null(col("dec_minutos") > col("threshold_minutes"), False)
    return daily_totals.withColumn("threshold_minutes", threshold).withColumn(
        "is_major", is_major
    )


def _get_monthly_outages(events: DataFrame) -> DataFrame:
    """Return outages with their duration in hours, each attributed entirely to its start month."""
    hours = F.round(col("duracao_interrupcao_min") / 60, 4)
    columns = {"hours": hours, **year_and_month(col("ts_evento"))}
    return events.filter(is_outage()).withColumns(columns)


def _outage_impact_aggs() -> list[Column]:
    return [
        count("*").alias("num_interrupcoes"),
        F.sum(col("clientes_afetados") * to_decimal("hours")).alias("customer_hours"),
        F.sum("clientes_afetados").alias("customer_outages"),
    ]


def _dec_fec_columns(
    customer_hours: Column, customer_outages: Column, customer_count: Column
) -> dict[str, Column]:
    return {
        "dec_horas": rounded_ratio(customer_hours, customer_count, 4),
        "fec_vezes": rounded_ratio(to_decimal(customer_outages), customer_count, 4),
    }


def _violation_flags() -> dict[str, Column]:
    return {
        f"violacao_{name}": col(column) > col(f"limite_{column}")
        for name, column in _INDICATORS.items()
    }
