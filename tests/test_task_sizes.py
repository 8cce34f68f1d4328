"""Tests that the data volume per task stays bounded as the table grows."""

from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from feederlake.plans.readings import with_deltas_by_substation
from feederlake.session import materialize

ROW_COUNT = 24_000
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def test_wide_readings_are_scanned_in_small_partitions_before_shuffle(spark, settings):
    # Mimic a large table, where Spark does not split files further just to use idle cores.
    settings({"spark.sql.files.minPartitionNum": "1"})
    settings({"spark.sql.parquet.compression.codec": "none"})
    readings_df = spark.range(ROW_COUNT, numPartitions=4).selectExpr(
        "string(id) AS leitura_id",
        "string(id % 8) AS medidor_id",
        "'S1' AS subestacao_id",
        "double(id) AS kwh_ativo",
        "timestamp_seconds(id) AS ts_leitura",
        "rpad(string(id), 1000, '.') AS filler",
    )
    materialized_df = materialize(readings_df)

    def get_max_rows_per_task():
        tagged_df = materialized_df.withColumn("task", spark_partition_id())
        deltas_df = with_deltas_by_substation(tagged_df, materialized_df)
        assert deltas_df.filter("delta_kwh = 8").count() == ROW_COUNT - 8
        return deltas_df.groupBy("task").count().agg(F.max("count")).first()[0]

    assert get_max_rows_per_task() <= ROW_COUNT / 2
    assert spark.conf.get(MAX_PARTITION_BYTES_KEY, None) is None
    settings({MAX_PARTITION_BYTES_KEY: "128m"})
    assert get_max_rows_per_task() == ROW_COUNT
