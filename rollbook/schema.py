"""Declared schemas of the register's tables."""

from pyspark.sql import types as T

ROSTER_COLUMNS = ["id", "name", "age", "age_raw", "class_name"]

ROSTER = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.LongType()),
        T.StructField("age_raw", T.StringType()),
        T.StructField("class_name", T.StringType()),
    ]
)

COUNTER = T.StructType(
    [
        T.StructField("last_id", T.LongType()),
        T.StructField("last_seq", T.LongType()),
    ]
)

CHANGE_COLUMNS = ["seq", "op", "id", "name", "age", "class_name", "logged_at"]

CHANGES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.StringType()),
        T.StructField("class_name", T.StringType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)

WEB_REQUESTS = T.StructType(
    [
        T.StructField("req_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("method", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("query", T.MapType(T.StringType(), T.StringType())),
        T.StructField("form", T.MapType(T.StringType(), T.StringType())),
    ]
)

SEARCH_TERMS = T.StructType(
    [
        T.StructField("term_id", T.LongType()),
        T.StructField("term", T.StringType()),
    ]
)

LOOKUP_KEYS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("id", T.LongType()),
    ]
)

OUTCOMES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("outcome", T.StringType()),
    ]
)

# Every outcome a change can have, in the order they are tested.
OUTCOME_NAMES = [
    "stale",
    "invalid",
    "skipped",
    "inserted",
    "not_found",
    "rejected",
    "updated",
    "deleted",
]

#: Pages of the front end by search term (null: the full list), with their requests and current student count.
PAGE_TOTALS = "term string, requests long, total long"
