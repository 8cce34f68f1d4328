"""Validate a topic's messages and split them into accepted and quarantined records."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, when

from feederlake.plans.validation import with_rejection_reason
from feederlake.schemas import MESSAGE_FIELDS, Feed
from feederlake.sources.codec import with_broker_lineage
from feederlake.sources.lake import Lake
from feederlake.sources.tables import DerivedTable


@dataclass(frozen=True)
class FeedValidation:
    """Validates one feed's messages and exposes the results.

    Accepted and quarantined records are partitions of the same table, so messages are parsed once
    and the two row counts always add up to the input count.
    """

    lake: Lake
    feed: Feed

    @property
    def _table(self) -> DerivedTable:
        table_path = self.lake.root / "screened" / self.feed.kind
        return DerivedTable(
            table_path, ["verdict"], self.lake.file_format, gather=False
        )

    def run(self, messages_df: DataFrame) -> None:
        """Validate the messages and overwrite any previous results."""
        is_rejected = isnotnull("reason")
        result_columns = {
            "verdict": when(is_rejected, "quarantine").otherwise("accepted"),
            "msg_value": when(is_rejected, col("msg_value")),
        }
        validated_df = with_rejection_reason(messages_df, self.feed).withColumns(
            result_columns
        )
        self._table.replace(validated_df.drop("is_readable", "has_wrong_type"))

    def accepted(self) -> DataFrame:
        """Return the decoded messages that passed validation."""
        return with_broker_lineage(
            self._table.read().filter("verdict = 'accepted'"), self.feed
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected messages with their raw payload, `record_id` and `reason`."""
        rejected_df = self._table.read().filter("verdict = 'quarantine'")
        return rejected_df.selectExpr(
            *MESSAGE_FIELDS, f"{self.feed.id_field} AS record_id", "reason"
        )
