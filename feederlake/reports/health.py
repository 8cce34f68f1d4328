"""Reports on the feeder health table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from feederlake.functions.basics import bucket_by_upper_bound
from feederlake.functions.numeric import rounded_mean
from feederlake.operators.ranking import top_k
from feederlake.policy import AGE_BANDS
from feederlake.schemas import FEEDER_KEY


def by_region(health: DataFrame) -> DataFrame:
    """Summarize mean health index, feeder counts by class, MTTR and MTBF per region."""
    health_class = col("classificacao_saude")
    return health.groupBy("regional").agg(
        rounded_mean("indice_saude", 1).alias("indice_medio"),
        count("*").alias("alimentadores"),
        count_if(health_class == "CRITICO").alias("criticos"),
        count_if(health_class == "ATENCAO").alias("atencao"),
        count_if(health_class == "NORMAL").alias("normais"),
        rounded_mean("mttr_min", 1).alias("mttr_medio_min"),
        rounded_mean("mtbf_horas", 1).alias("mtbf_medio_horas"),
    )


def summarize_by_age(health: DataFrame) -> DataFrame:
    """Summarize feeder health by substation age band. Null ages fall in the oldest band."""
    return health.groupBy(
        bucket_by_upper_bound(col("se_idade_anos"), AGE_BANDS).alias("faixa_idade")
    ).agg(
        rounded_mean("indice_saude", 1).alias("saude_media"),
        rounded_mean("total_falhas", 1).alias("falhas_media"),
        count("*").alias("alimentadores"),
    )


def summarize_by_region_and_class(health: DataFrame) -> DataFrame:
    """Summarize feeder health by region and health class."""
    return health.groupBy("regional", "classificacao_saude").agg(
        count("*").alias("alimentadores"),
        rounded_mean("indice_saude", 1).alias("indice_medio"),
        rounded_mean("total_falhas", 1).alias("falhas_medio"),
        rounded_mean("mttr_min", 0).alias("mttr_medio_min"),
        F.sum("total_clientes_afetados").alias("clientes_afetados_total"),
    )


def critical_feeders(health: DataFrame, limit: int = 10) -> DataFrame:
    """Return the critical feeders with the lowest health index."""
    critical = health.filter(col("classificacao_saude") == "CRITICO").select(
        *FEEDER_KEY,
        "indice_saude",
        "total_falhas",
        "mttr_min",
        "mtbf_horas",
        "eventos_criticos",
        "acao_recomendada",
        "prazo_intervencao_dias",
    )
    return top_k(critical, ["indice_saude", *FEEDER_KEY], limit)
