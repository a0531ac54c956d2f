"""Explicit schemas of the raw inputs and of the stored tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

EVENT = StructType(
    [
        StructField("event_info", StringType()),
        StructField("event_timestamp", StringType()),
        StructField("event_type", StringType()),
    ]
)

HISTORY = ArrayType(EVENT)

TRAIN_SESSIONS = StructType(
    [
        StructField("seq", LongType(), False),
        StructField("user_history", HISTORY, False),
        StructField("item_bought", LongType(), False),
    ]
)

TEST_SESSIONS = StructType(
    [
        StructField("seq", LongType(), False),
        StructField("user_history", HISTORY, False),
    ]
)

CATALOG = StructType(
    [
        StructField("item_id", LongType(), False),
        StructField("title", StringType(), False),
        StructField("domain_id", StringType()),
        StructField("category_id", StringType(), False),
        StructField("price", DoubleType()),
        StructField("condition", StringType()),
    ]
)

ITEMS = StructType(CATALOG.fields + [StructField("lang", StringType())])

WORD_VECTORS = StructType(
    [
        StructField("lang", StringType(), False),
        StructField("token", StringType(), False),
        StructField("vector", ArrayType(FloatType()), False),
    ]
)

SESSION_RISK = StructType(
    [
        StructField("seq", LongType(), False),
        StructField("ndcg_zero_pred", DoubleType()),
    ]
)

TRAIN_EVENTS = StructType(
    [
        StructField("seq", LongType()),
        StructField("pos", IntegerType()),
        StructField("event_type", StringType()),
        StructField("item_id", LongType()),
        StructField("query", StringType()),
        StructField("event_ts", TimestampNTZType()),
        StructField("time_diff", LongType()),
        StructField("item_bought", LongType()),
        StructField("lang_seq", StringType()),
        StructField("in_nav", BooleanType()),
    ]
)

TEST_EVENTS = StructType([f for f in TRAIN_EVENTS.fields if f.name not in ("item_bought", "in_nav")])

RECOMMENDATIONS = StructType(
    [
        StructField("seq", LongType()),
        StructField("rank", IntegerType()),
        StructField("item_id", LongType()),
        StructField("score", DoubleType()),
    ]
)
