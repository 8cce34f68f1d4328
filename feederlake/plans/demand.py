"""How heavily feeders are loaded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, min_by, struct, try_divide

from feederlake.functions.numeric import exact_sum
from feederlake.functions.times import time_bucket_index, slot_start, utc_date
from feederlake.policy import READING_SLOT_SECONDS


def compute_daily_peaks(readings: DataFrame) -> DataFrame:
    """Each feeder's highest quarter-hour of metered demand per day, and its load factor.

    A meter counts once per slot, with its highest demand, and of equal slots the earliest is the
    peak. The load factor is mean over peak: a low one marks capacity that is needed only briefly.
    """
    start = slot_start(
        time_bucket_index(col("ts_leitura"), READING_SLOT_SECONDS), READING_SLOT_SECONDS
    )
    slots = (
        readings.select(
            "alimentador_id", "medidor_id", start.alias("slot"), "kw_demanda"
        )
        .dropna()
        .groupBy("alimentador_id", "slot", "medidor_id")
        .agg(F.max("kw_demanda").alias("meter_kw"))
        .groupBy("alimentador_id", "slot")
        .agg(exact_sum("meter_kw").alias("kw"))
    )
    return slots.groupBy("alimentador_id", utc_date(col("slot")).alias("day")).agg(
        count("*").alias("slots"),
        min_by("slot", struct(-col("kw"), "slot")).alias("peak_at"),
        F.max("kw").alias("peak_kw"),
        avg("kw").alias("mean_kw"),
        try_divide(avg("kw"), F.max("kw")).alias("load_factor"),
    )
