"""Validation of messages against their declared schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from feederlake.functions.basics import any_of, first_match
from feederlake.functions.times import parse_time
from feederlake.schemas import Feed
from feederlake.sources.codec import parse_messages


def with_rejection_reason(messages: DataFrame, feed: Feed) -> DataFrame:
    """Parse messages and add the first failed check as `reason`, which is null for valid messages."""
    required_fields = (feed.id_field, feed.time_field, *feed.required)
    unknown_label_checks = (
        ~col(name).isin(*labels) for name, labels in feed.labels.items()
    )
    rejection_rules = [
        (~col("is_readable"), "unreadable"),
        (any_of(map(isnull, required_fields)), "missing_field"),
        (parse_time(col(feed.time_field)).isNull(), "bad_time"),
        (any_of(unknown_label_checks), "unknown_label"),
        (col("has_wrong_type"), "wrong_type"),
    ]
    return parse_messages(messages, feed).withColumn(
        "reason", first_match(rejection_rules)
    )
