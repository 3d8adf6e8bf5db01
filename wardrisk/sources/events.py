"""Join keys and value columns of the three event tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


@dataclass(frozen=True)
class EventTable:
    """Column mapping for an event table: ``owner`` is the join key to stays and ``value`` is the measurement column."""

    owner: str
    value: str

    def in_common_form(self, events: DataFrame) -> DataFrame:
        """Project events to the common schema (join key, itemid, charttime, value)."""
        return events.select(
            self.owner, "itemid", "charttime", col(self.value).alias("value")
        )


EVENT_TABLES = {
    "labevents": EventTable(owner="subject_id", value="valuenum"),
    "chartevents": EventTable(owner="stay_id", value="valuenum"),
    "outputevents": EventTable(owner="stay_id", value="value"),
}

# An event is late-arriving if its storetime is more than this many hours after its charttime.
LATE_AFTER_HOURS = 24
