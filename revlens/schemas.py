"""Schemas of the stored tables."""

from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType


def _strings(*names: str) -> list[StructField]:
    return [StructField(n, StringType()) for n in names]


# One row per line of the business file; line_no is the line's position.
BUSINESS = StructType(_strings("business_id", "full_address", "categories", "extra") + [StructField("line_no", LongType())])

# One row per line of the review file; stars is the rating text as written.
REVIEW = StructType(_strings("review_id", "user_id", "business_id", "stars"))

# One row per line of the user file.
REVIEWERS = StructType(_strings("user_id", "name", "url"))

# Raw lines of later deliveries: file is KIND/batch-NNN/NAME.csv.
FEED_LINES = StructType([StructField("file", StringType()), StructField("line_no", LongType()), StructField("line", StringType())])

# What users of the site do: one row per event.
EVENTS = StructType([StructField("event_id", LongType()), StructField("ts", TimestampNTZType()), StructField("user_id", LongType())])

TABLE_SCHEMAS = {
    "business": BUSINESS,
    "review": REVIEW,
    "reviewers": REVIEWERS,
    "feed_lines": FEED_LINES,
    "events": EVENTS,
}
