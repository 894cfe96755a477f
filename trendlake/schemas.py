"""Declared schemas. Nothing in the lake or in the payloads is inferred."""

from pyspark.sql import types as T

TREND = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("promoted_content", T.StringType()),
        T.StructField("query", T.StringType()),
        T.StructField("tweet_volume", T.LongType()),
    ]
)

LOCATION = T.StructType([T.StructField("name", T.StringType()), T.StructField("woeid", T.LongType())])

# A response body is a list; only its first element is read.
PAYLOAD = T.ArrayType(
    T.StructType(
        [
            T.StructField("as_of", T.StringType()),
            T.StructField("created_at", T.StringType()),
            T.StructField("locations", T.ArrayType(LOCATION)),
            T.StructField("trends", T.ArrayType(TREND)),
        ]
    )
)

RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("collector", T.StringType()),
        T.StructField("place_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

LAKE = T.StructType(
    [
        T.StructField("place_id", T.LongType()),
        T.StructField("as_of", T.TimestampType()),
        T.StructField("pos", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("tweet_volume", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("minute", T.IntegerType()),
        T.StructField("category", T.StringType()),
    ]
)
LAKE_COLUMNS = tuple(f.name for f in LAKE.fields)

# Stored layout: the lake columns plus the batch that wrote them.
LAKE_STORED = T.StructType(LAKE.fields + [T.StructField("batch_id", T.StringType())])

OBSERVATION_COLUMNS = ("place_id", "as_of", "pos", "name", "tweet_volume")

LATEST_REPORT = T.StructType(
    [
        T.StructField("place_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("tweet_volume", T.LongType()),
    ]
)

DURATION_REPORT = T.StructType(
    [
        T.StructField("place_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("hour", T.DoubleType()),
    ]
)
