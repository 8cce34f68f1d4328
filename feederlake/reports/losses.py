"""Reports on the commercial losses table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc

from feederlake.functions.numeric import rounded_sum
from feederlake.operators.dedup import first_per_key
from feederlake.operators.ranking import top_k
from feederlake.schemas import FEEDER_KEY


def summarize_by_region(losses: DataFrame) -> DataFrame:
    """Summarize revenue and energy losses by region."""
    return losses.groupBy("regional").agg(
        rounded_sum("receita_perdida_fraude_rs", 2).alias("perda_fraude_rs"),
        rounded_sum("enf_receita_perdida_rs", 2).alias("perda_enf_rs"),
        rounded_sum("total_perda_estimada_rs", 2).alias("perda_total_rs"),
        rounded_sum("kwh_total_reportado", 2).alias("kwh_total"),
        rounded_sum("enf_kwh", 2).alias("enf_total_kwh"),
        count("*").alias("alimentadores"),
    )


def summary(losses: DataFrame) -> DataFrame:
    """Return network-wide loss totals and counts of critical- and high-risk feeders."""
    risk_level = col("nivel_risco_perda")
    return losses.agg(
        rounded_sum("total_perda_estimada_rs", 2).alias("perda_total_rs"),
        rounded_sum("receita_perdida_fraude_rs", 2).alias("fraude_rs"),
        rounded_sum("enf_receita_perdida_rs", 2).alias("enf_rs"),
        rounded_sum("enf_kwh", 2).alias("enf_total_kwh"),
        rounded_sum("kwh_estimado_desviado", 2).alias("kwh_desviado"),
        count("*").alias("alimentadores_analisados"),
        count_if(risk_level == "CRITICO").alias("risco_critico"),
        count_if(risk_level == "ALTO").alias("risco_alto"),
    )


def top_losses(losses: DataFrame, limit: int = 10) -> DataFrame:
    """Return the feeders with the highest total estimated loss."""
    feeder_losses = losses.select(
        *FEEDER_KEY,
        "leituras_suspeitas",
        "pct_suspeitas",
        "kwh_estimado_desviado",
        "receita_perdida_fraude_rs",
        "enf_kwh",
        "enf_receita_perdida_rs",
        "total_perda_estimada_rs",
        "nivel_risco_perda",
    )
    return _top_k_by_loss(feeder_losses, limit)


def compare_with_health(
    losses: DataFrame, health: DataFrame, limit: int = 15
) -> DataFrame:
    """Join the high-risk feeders with the largest losses to their health metrics.

    Poor health suggests a repair, while good health suggests an inspection. Health rows are
    deduplicated per feeder, keeping the row with the most failures.
    """
    at_risk = _top_k_by_loss(
        losses.filter(col("nivel_risco_perda").isin("CRITICO", "ALTO")), limit
    )
    deduped_health = first_per_key(
        health, ["alimentador_id"], [desc("total_falhas"), "indice_saude"]
    )
    feeder_health = deduped_health.select(
        "alimentador_id", "indice_saude", "classificacao_saude"
    )
    joined = at_risk.join(feeder_health, "alimentador_id", "left").select(
        "ranking",
        *FEEDER_KEY,
        "nivel_risco_perda",
        F.round("total_perda_estimada_rs").alias("perda_total_rs"),
        F.round("receita_perdida_fraude_rs").alias("perda_fraude_rs"),
        F.round("enf_receita_perdida_rs").alias("perda_enf_rs"),
        col("pct_suspeitas").alias("pct_fraude"),
        "indice_saude",
        "classificacao_saude",
    )
    return joined.orderBy("ranking").limit(limit)


def _top_k_by_loss(losses: DataFrame, limit: int) -> DataFrame:
    return top_k(losses, [desc("total_perda_estimada_rs"), *FEEDER_KEY], limit)
