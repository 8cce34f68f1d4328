"""Reports that combine continuity, health and loss KPIs."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, count_if, desc, isnotnull, lit

from feederlake.functions.basics import fill_null
from feederlake.functions.numeric import exact_sum
from feederlake.operators.profiles import union_with_label, value_counts
from feederlake.operators.ranking import top_k
from feederlake.plans.continuity import count_customers_per_feeder
from feederlake.plans.health import compute_feeder_reliability
from feederlake.plans.losses import compute_energy_not_supplied, compute_fraud_losses
from feederlake.policy import DEFAULT_POLICY, Policy
from feederlake.session import materialize


def region_status_counts(
    continuity: DataFrame, health: DataFrame, losses: DataFrame
) -> DataFrame:
    """Count rows per region by DEC traffic-light status, health class and loss risk level."""
    return (
        value_counts(continuity, ["semaforo_dec"], by=["regional"])
        .union(value_counts(health, ["classificacao_saude"], by=["regional"]))
        .union(value_counts(losses, ["nivel_risco_perda"], by=["regional"]))
    )


def substation_overview(
    events: DataFrame,
    readings: DataFrame,
    continuity: DataFrame,
    health: DataFrame,
    losses: DataFrame,
) -> DataFrame:
    """Summarize the five derived tables by region and substation."""
    group_keys = ("regional", "subestacao_id")
    row_marker = lit(1)
    projections = [
        events.select(*group_keys, row_marker.alias("event")),
        readings.select(*group_keys, row_marker.alias("reading"), "is_suspeita_fraude"),
        continuity.select(*group_keys, row_marker.alias("month"), "violacao_alguma"),
        health.select(*group_keys, "classificacao_saude", "indice_saude"),
        losses.select(*group_keys, "total_perda_estimada_rs"),
    ]
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), projections
    )
    return combined.groupBy(*group_keys).agg(
        count("event").alias("events"),
        count("reading").alias("readings"),
        count_if("is_suspeita_fraude").alias("suspect_readings"),
        count("month").alias("feeder_months"),
        count_if("violacao_alguma").alias("violations"),
        count_if(col("classificacao_saude") == "CRITICO").alias("critical_feeders"),
        F.min("indice_saude").alias("worst_health"),
        fill_null(exact_sum("total_perda_estimada_rs"), 0).alias("total_loss"),
    )


def leaderboards(
    events: DataFrame,
    readings: DataFrame,
    limit: int = 5,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Rank the top feeders by customers, failures, shortest MTBF, fraud and energy not supplied."""

    def rank_feeders(
        df: DataFrame, metric_col: str, ascending: bool = False
    ) -> DataFrame:
        feeder_metrics = df.filter(isnotnull("alimentador_id")).select(
            "alimentador_id", col(metric_col).cast("double").alias("figure")
        )
        sort_order = asc("figure") if ascending else desc("figure")
        return top_k(feeder_metrics, [sort_order, "alimentador_id"], limit)

    reliability_cols = ("alimentador_id", "total_falhas", "pares_falha", "mtbf_horas")
    reliability = materialize(
        compute_feeder_reliability(events).select(*reliability_cols)
    )
    feeder_mtbf = reliability.filter(col("pares_falha") > 0).select(
        "alimentador_id", "mtbf_horas"
    )
    rankings = {
        "customers": rank_feeders(
            count_customers_per_feeder(readings), "total_clientes_conjunto"
        ),
        "faults": rank_feeders(reliability, "total_falhas"),
        "mtbf": rank_feeders(feeder_mtbf.distinct(), "mtbf_horas", ascending=True),
        "fraud": rank_feeders(
            compute_fraud_losses(readings, policy), "receita_perdida_fraude_rs"
        ),
        "unsupplied": rank_feeders(
            compute_energy_not_supplied(events, policy), "enf_kwh"
        ),
    }
    return union_with_label("board", rankings)
