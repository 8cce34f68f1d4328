"""Message topics backed by Kafka or by Parquet files with the same schema."""

import os
import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from feederlake.schemas import ALARMS, EVENTS, MESSAGE_FIELDS, READINGS, Feed, to_ddl
from feederlake.session import parquet_options
from feederlake.sources.files import Location

# Default Kafka topic and maximum micro-batch size for each feed.
TOPIC_NAMES = {
    EVENTS: "rede.eventos",
    READINGS: "rede.leituras",
    ALARMS: "rede.alarmes",
}
MESSAGES_PER_BATCH = {EVENTS: 5_000, READINGS: 10_000, ALARMS: 5_000}

# Environment variables for the bootstrap servers and optional SASL credentials.
SERVERS_ENV_VAR = "KAFKA_BOOTSTRAP_SERVERS"
USERNAME_ENV_VAR = "KAFKA_SASL_USERNAME"
PASSWORD_ENV_VAR = "KAFKA_SASL_PASSWORD"

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_COUNTER_BITS = 33


class Topic(Protocol):
    """A source and sink of messages with the `schemas.MESSAGE_FIELDS` schema."""

    def stream(self) -> DataFrame:
        """Stream messages from the earliest offset."""

    def snapshot(self) -> DataFrame:
        """Batch-read all available messages without affecting any stream's offsets."""

    def publish(self, messages_df: DataFrame) -> None:
        """Publish messages from the `msg_key` and `msg_value` columns."""


@dataclass(frozen=True)
class FileTopic:
    """A topic backed by a Parquet file or an append-only directory of Parquet files."""

    spark: SparkSession
    path: str
    files_per_batch: int | None = None

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.schema(to_ddl(MESSAGE_FIELDS))
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # Spark only streams a single file if its path is a glob, so bracket the last character.
        return reader.parquet(re.sub(r"(\w)/*$", r"[\1]", self.path))

    def snapshot(self) -> DataFrame:
        return self.spark.read.schema(to_ddl(MESSAGE_FIELDS)).parquet(self.path)

    def publish(self, messages_df: DataFrame) -> None:
        row_index = monotonically_increasing_id().bitwiseAND(2**_ROW_COUNTER_BITS - 1)
        messages_df.select(
            "msg_key",
            "msg_value",
            lit(self.path.rstrip("/").rpartition("/")[2]).alias("msg_topic"),
            spark_partition_id().alias("msg_partition"),
            (row_index + self._next_offset()).alias("msg_offset"),
            current_timestamp().alias("msg_timestamp"),
        ).write.options(**parquet_options(self.spark)).mode("append").parquet(self.path)

    def _next_offset(self) -> int:
        if not Location(self.spark, self.path).exists():
            return 0
        return self.snapshot().agg(F.max("msg_offset") + 1).first()[0] or 0


@dataclass(frozen=True)
class Broker:
    """Kafka connection settings. Uses SASL_SSL if credentials are set, otherwise plaintext.

    Attributes:
        topic_names: Overrides for the default topic names, keyed by feed kind.
        extra_options: Additional options for Spark's Kafka source and sink, such as
            `kafka.request.timeout.ms`. These take precedence over the options set here.
    """

    servers: str
    username: str | None = None
    password: str | None = field(default=None, repr=False)
    topic_names: Mapping[str, str] = field(default_factory=dict)
    extra_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        if bool(self.username) != bool(self.password):
            raise ValueError(
                "A broker needs both a user name and a password, or neither."
            )

    @classmethod
    def from_environment(cls, environment: Mapping[str, str] = os.environ) -> "Broker":
        """Load the connection settings from environment variables."""
        servers = environment.get(SERVERS_ENV_VAR)
        if not servers:
            raise ValueError(f"Set {SERVERS_ENV_VAR} to the broker's host:port list.")
        return cls(
            servers,
            environment.get(USERNAME_ENV_VAR),
            environment.get(PASSWORD_ENV_VAR),
        )

    def topic(
        self, spark: SparkSession, feed: Feed, batch_size: int | None = None
    ) -> "KafkaTopic":
        """Return the Kafka topic for a feed."""
        name = self.topic_names.get(feed.kind, TOPIC_NAMES[feed])
        return KafkaTopic(spark, self, name, batch_size or MESSAGES_PER_BATCH[feed])

    def options(self) -> dict[str, str]:
        """Return the connection options for Spark's Kafka source and sink."""
        options = {"kafka.bootstrap.servers": self.servers}
        if not self.username:
            return {**options, **self.extra_options}
        user, password = (
            re.sub(r'([\\"])', r"\\\1", s) for s in (self.username, self.password)
        )
        module = "org.apache.kafka.common.security.plain.PlainLoginModule"
        return options | {
            "kafka.security.protocol": "SASL_SSL",
            "kafka.sasl.mechanism": "PLAIN",
            "kafka.sasl.jaas.config": f'{module} required username="{user}" password="{password}";',
            **self.extra_options,
        }


@dataclass(frozen=True)
class KafkaTopic:
    """A topic backed by Kafka. Requires Spark's `spark-sql-kafka-0-10` package."""

    spark: SparkSession
    broker: Broker
    name: str
    batch_messages: int = 5_000
    task_messages: int = 500_000

    def read_options(self) -> dict[str, str]:
        """Return options to read from earliest, skip expired offsets and split large partitions."""
        return {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            "maxRecordsPerPartition": str(self.task_messages),
            **self.broker.options(),
        }

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(**self.read_options())
        return from_kafka_records(
            reader.option("maxOffsetsPerTrigger", self.batch_messages).load()
        )

    def snapshot(self) -> DataFrame:
        return from_kafka_records(
            self.spark.read.load(format="kafka", **self.read_options())
        )

    def publish(self, messages_df: DataFrame) -> None:
        records_df = messages_df.selectExpr("msg_key AS key", "msg_value AS value")
        records_df.write.save(format="kafka", topic=self.name, **self.broker.options())


def from_kafka_records(df: DataFrame) -> DataFrame:
    """Map Spark's Kafka source columns to the common message schema."""
    return df.select(
        *(col(name.removeprefix("msg_")).alias(name) for name in MESSAGE_FIELDS)
    )
