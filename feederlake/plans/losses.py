"""Revenue lost to suspected fraud and to energy not supplied (ENF) during outages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    month,
    when,
    year,
)

from feederlake.functions.basics import bucket_by_lower_bound, fill_null
from feederlake.functions.events import is_outage
from feederlake.functions.meters import tariff
from feederlake.functions.numeric import (
    to_decimal,
    decimal_literal,
    exact_mean,
    exact_sum,
    transform_exact_sum,
    rounded_ratio,
    rounded_sum,
)
from feederlake.functions.times import utc_date, utc_hour
from feederlake.operators.joins import as_of_join
from feederlake.policy import DEFAULT_POLICY, LOSS_RISKS, Policy
from feederlake.schemas import FEEDER_KEY, LAYOUT_VERSION


def feeder_losses(
    events: DataFrame, readings: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute fraud losses, outage losses and risk level per feeder and location with readings.

    If a feeder's readings report several locations, its full outage loss is repeated in each row.
    """
    losses = (
        compute_fraud_losses(readings, policy)
        .join(compute_energy_not_supplied(events, policy), "alimentador_id", "left")
        .fillna(
            0,
            [
                "num_interrupcoes",
                "soma_clientes_afetados",
                "enf_kwh",
                "enf_receita_perdida_rs",
            ],
        )
    )
    total_loss = F.round(
        col("receita_perdida_fraude_rs") + col("enf_receita_perdida_rs"), 2
    )
    return losses.withColumn("total_perda_estimada_rs", total_loss).withColumns(
        {
            "nivel_risco_perda": bucket_by_lower_bound(
                col("total_perda_estimada_rs"), LOSS_RISKS
            ),
            "versao_gold": lit(LAYOUT_VERSION),
        }
    )


def compute_fraud_losses(
    readings: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate diverted energy and lost revenue from suspect readings per feeder and location."""
    is_suspect = col("is_suspeita_fraude")
    kwh = col("delta_kwh_ajustado")
    suspect_count = count_if(is_suspect & isnotnull("medidor_id"))

    def estimate_loss(factor: float, price: Column | None = None) -> Column:
        multiplier = decimal_literal(factor)
        return fill_null(
            transform_exact_sum(
                when(is_suspect, kwh),
                lambda total: F.round(total * multiplier, 2),
                price,
            ),
            0,
        )

    diverted_kwh = estimate_loss(policy.diverted_factor)
    unbilled_revenue = estimate_loss(
        policy.unbilled_factor, tariff(col("tipo_medidor"), policy)
    )
    return readings.groupBy(*FEEDER_KEY).agg(
        count("*").alias("total_leituras"),
        suspect_count.alias("leituras_suspeitas"),
        rounded_ratio(to_decimal(suspect_count * 100), count("*"), 1).alias(
            "pct_suspeitas"
        ),
        rounded_sum(kwh, 2).alias("kwh_total_reportado"),
        diverted_kwh.alias("kwh_estimado_desviado"),
        unbilled_revenue.alias("receita_perdida_fraude_rs"),
        avg("score_fraude").alias("score_fraude_medio"),
    )


def compute_energy_not_supplied(
    events: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate each feeder's outage losses, assuming a flat demand per customer."""
    kw_minutes = _customer_minutes() * decimal_literal(policy.customer_demand_kw)
    lost_revenue = rounded_ratio(
        kw_minutes * decimal_literal(policy.mean_tariff), lit(60), 2
    )
    return (
        _filter_feeder_outages(events)
        .groupBy("alimentador_id")
        .agg(
            count("*").alias("num_interrupcoes"),
            F.sum("clientes_afetados").alias("soma_clientes_afetados"),
            exact_mean("duracao_interrupcao_min").alias("duracao_media_min"),
            rounded_ratio(kw_minutes, lit(60), 2).alias("enf_kwh"),
            lost_revenue.alias("enf_receita_perdida_rs"),
        )
    )


def compute_unsupplied_energy_from_demand(
    events: DataFrame, readings: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate energy not supplied from each feeder's mean measured demand by hour of day.

    Outages in an hour without measurements fall back to the flat demand.
    """
    hourly_demand = readings.groupBy(
        "alimentador_id", utc_hour(col("ts_leitura")).alias("hour")
    ).agg(avg("kw_demanda").alias("demand_kw"))
    hourly_outages = (
        _filter_feeder_outages(events)
        .groupBy("alimentador_id", utc_hour(col("ts_evento")).alias("hour"))
        .agg(
            count("*").alias("hour_outages"),
            (_customer_minutes().cast("double") / 60).alias("customer_hours"),
        )
    )
    measured_count = when(isnotnull("demand_kw"), col("hour_outages")).otherwise(0)
    kwh = F.sum(
        col("customer_hours") * fill_null("demand_kw", policy.customer_demand_kw)
    )
    return (
        hourly_outages.join(hourly_demand, ["alimentador_id", "hour"], "left")
        .groupBy("alimentador_id")
        .agg(
            F.sum("hour_outages").alias("outages"),
            F.sum(measured_count).alias("measured_outages"),
            kwh.alias("measured_kwh"),
            (F.sum("customer_hours") * policy.customer_demand_kw).alias("flat_kwh"),
            (kwh * policy.mean_tariff).alias("lost_revenue"),
        )
    )


def compute_fraud_losses_at_dated_tariffs(
    readings: DataFrame, tariffs: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute monthly fraud losses using the tariff in effect on each reading's date."""
    daily_suspects = (
        readings.filter(col("is_suspeita_fraude"))
        .groupBy(
            "alimentador_id", "tipo_medidor", utc_date(col("ts_leitura")).alias("day")
        )
        .agg(
            count("*").alias("suspects"),
            exact_sum("delta_kwh_ajustado").alias("kwh"),
        )
    )
    priced = as_of_join(
        daily_suspects, tariffs, "tipo_medidor", at=col("day"), since="vigente_desde"
    )
    fallback_count = when(isnull("tarifa_rs_kwh"), col("suspects")).otherwise(0)
    energy_value = F.sum(col("kwh") * fill_null("tarifa_rs_kwh", policy.mean_tariff))
    return priced.groupBy(
        "alimentador_id", year("day").alias("ano"), month("day").alias("mes")
    ).agg(
        F.sum("suspects").alias("suspect_readings"),
        F.sum(fallback_count).alias("fallback_readings"),
        (F.sum("kwh") * policy.diverted_factor).alias("kwh_estimado_desviado"),
        (energy_value * policy.unbilled_factor).alias("receita_perdida_fraude_rs"),
    )


def _filter_feeder_outages(events: DataFrame) -> DataFrame:
    return events.filter(is_outage() & isnotnull("alimentador_id"))


def _customer_minutes() -> Column:
    return fill_null(
        F.sum(col("clientes_afetados") * to_decimal("duracao_interrupcao_min")), 0
    )
