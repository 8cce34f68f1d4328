"""Reports on the monthly continuity table. Means weight every feeder-month equally."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, desc

from feederlake.functions.numeric import exact_mean, exact_sum, rounded_mean
from feederlake.operators.ranking import top_k
from feederlake.schemas import FEEDER_MONTH_KEY


def summary(continuity: DataFrame) -> DataFrame:
    """Compute network-wide mean indicators and violation counts."""
    return continuity.agg(
        exact_mean("dec_horas").alias("dec_medio_horas"),
        exact_mean("fec_vezes").alias("fec_medio_vezes"),
        exact_mean("dec_minutos").alias("dec_medio_minutos"),
        count_if("violacao_dec").alias("violacoes_dec"),
        count_if("violacao_fec").alias("violacoes_fec"),
        count_if("violacao_alguma").alias("violacoes_total"),
        count("*").alias("total_registros"),
    )


def violations_by_area(continuity: DataFrame) -> DataFrame:
    """Compute violation counts and mean indicators by area type (urban, suburban or rural)."""
    return continuity.groupBy("tipo_area").agg(
        count("*").alias("total"),
        count_if("violacao_dec").alias("violacoes_dec"),
        count_if("violacao_fec").alias("violacoes_fec"),
        rounded_mean("dec_horas", 3).alias("dec_medio"),
        rounded_mean("fec_vezes", 3).alias("fec_medio"),
    )


def summarize_by_region(continuity: DataFrame) -> DataFrame:
    """Compute mean indicators, DEC limit utilization and violation counts by region."""
    return continuity.groupBy("regional").agg(
        rounded_mean("dec_horas", 4).alias("dec_medio_horas"),
        rounded_mean("fec_vezes", 4).alias("fec_medio_vezes"),
        rounded_mean("pct_limite_dec", 1).alias("pct_limite_dec_medio"),
        count("*").alias("alimentadores"),
        count_if("violacao_alguma").alias("violacoes"),
    )


def compliance_matrix(continuity: DataFrame) -> DataFrame:
    """Summarize compliance by region, area type and DEC traffic-light status."""
    return continuity.groupBy("regional", "tipo_area", "semaforo_dec").agg(
        count("*").alias("alimentadores"),
        rounded_mean("dec_horas", 3).alias("dec_medio_horas"),
        rounded_mean("fec_vezes", 3).alias("fec_medio_vezes"),
        rounded_mean("pct_limite_dec", 1).alias("uso_limite_dec_pct"),
        count_if("violacao_dec").alias("violacoes_dec"),
        F.sum("num_interrupcoes").alias("total_interrupcoes"),
        F.sum("interrupcoes_climaticas").alias("interrupcoes_climaticas"),
    )


def dec_by_substation(continuity: DataFrame) -> DataFrame:
    """Compute the unweighted sum of DEC over each substation's feeders and months."""
    total_dec = exact_sum("dec_horas")
    return continuity.groupBy("subestacao_id", "regional").agg(
        total_dec.alias("dec_acumulado")
    )


def worst_dec(continuity: DataFrame, limit: int = 10) -> DataFrame:
    """Return the feeder-months with the highest DEC (outage hours per customer)."""
    feeder_months = continuity.select(
        *FEEDER_MONTH_KEY,
        "tipo_area",
        "dec_horas",
        "dec_minutos",
        "fec_vezes",
        "limite_dec_horas",
        "pct_limite_dec",
        "semaforo_dec",
        "violacao_dec",
        "num_interrupcoes",
    )
    return top_k(feeder_months, [desc("dec_horas"), *FEEDER_MONTH_KEY], limit)


def dec_violations(continuity: DataFrame) -> DataFrame:
    """Return all feeder-months that exceed their DEC limit, highest limit utilization first."""
    return (
        continuity.filter("violacao_dec")
        .select(*FEEDER_MONTH_KEY, "dec_horas", "limite_dec_horas", "pct_limite_dec")
        .orderBy(desc("pct_limite_dec"), *FEEDER_MONTH_KEY)
    )
