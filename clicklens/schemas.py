"""Explicit schemas of every input and output of the click job.

Nothing is inferred from data: the message-record schema is the one a Kafka
source produces, and the file transport uses it unchanged.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

HEADER = StructType([StructField("key", StringType()), StructField("value", BinaryType())])

# One message as read from a topic.
RECORD = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
        StructField("headers", ArrayType(HEADER)),
    ]
)

RECORD_KEY = ["topic", "partition", "offset"]

# Static list of URLs reported on per minute.
LOOKUP = StructType([StructField("url", StringType())])

# Read log of the click job: when each (partition, offset) was read.
ARRIVALS = StructType(
    [
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("arrived_at", TimestampType()),
    ]
)

# Starts of the click job.
RUNS = StructType([StructField("run_id", LongType()), StructField("started_at", TimestampType())])

# Click log to be published to the clicks topic.
WEB_CLICKS = StructType([StructField("url", StringType()), StructField("clicked_at", TimestampType())])

# Outcome of decoding one record.
DECODED = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("key_valid", BooleanType()),
        StructField("value_valid", BooleanType()),
        StructField("value_type", StringType()),
        StructField("has_url", BooleanType()),
        StructField("has_time", BooleanType()),
    ]
)

CLICK = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("valid", BooleanType()),
        StructField("url", StringType()),
        StructField("time", LongType()),
        StructField("event_time", TimestampType()),
    ]
)

URL_COUNT = StructType([StructField("url", StringType()), StructField("count", LongType())])

DAILY_COUNT = StructType(
    [StructField("url", StringType()), StructField("day", DateType()), StructField("count", LongType())]
)

# Rows of the three outputs of the click job, tagged by output.
TAGGED_RESULT = StructType(
    [
        StructField("output", StringType()),
        StructField("url", StringType()),
        StructField("window_start", TimestampType()),
        StructField("window_end", TimestampType()),
        StructField("rowtime", TimestampType()),
        StructField("count", LongType()),
    ]
)
