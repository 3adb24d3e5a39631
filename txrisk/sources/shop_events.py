"""Map web shop events to transactions so that the same rules can score them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.text import format_ids
from txrisk.functions.times import format_iso_timestamp

# Transaction category for each event type.
EVENT_CATEGORIES = {
    "purchase": "elektronika",
    "click": "odzież",
    "view": "żywność",
    "signup": "książki",
}
DEFAULT_CATEGORY = "sport"


def events_to_transactions(events: DataFrame) -> DataFrame:
    """Convert each event to a transaction, with an amount of 0.25 PLN per 0.01 of event value."""
    category_map = F.create_map(
        *(F.lit(text) for pair in EVENT_CATEGORIES.items() for text in pair)
    )
    return events.select(
        *format_ids("event_id", "user_id", tx_width=10),
        (F.round(F.col("value") * 100) / 4).alias("amount"),
        F.coalesce(
            F.try_element_at(category_map, "event_type"), F.lit(DEFAULT_CATEGORY)
        ).alias("category"),
        F.hour("ts").alias("hour"),
        format_iso_timestamp("ts").alias("timestamp"),
    )
