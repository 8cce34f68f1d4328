"""Publish stored records and alarms derived from events to a topic."""

from pyspark.sql import DataFrame

from feederlake.plans.events import derive_alarms
from feederlake.plans.raw import get_latest_records, get_latest_full_records
from feederlake.schemas import ALARMS, EVENTS, Feed
from feederlake.sources.codec import encode
from feederlake.sources.topics import Topic


def publish_records(raw_df: DataFrame, feed: Feed, topic: Topic) -> None:
    """Publish the latest record for each id, to replay a feed or forward it to another consumer."""
    topic.publish(encode(get_latest_full_records(raw_df, feed), feed))


def publish_alarms(raw_events: DataFrame, topic: Topic) -> None:
    """Publish one protection alarm for each event whose latest record has high severity."""
    topic.publish(encode(derive_alarms(get_latest_records(raw_events, EVENTS)), ALARMS))
