"""Streaming jobs over the session tables of an input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickrank.plans import common
from clickrank.plans.baselines import FILL_TOP_SELLERS_SQL
from clickrank.plans.events import PREPARE_TRAIN_EVENTS_SQL
from clickrank.sources.tables import table_path
from clickrank.streaming import sessions as st


def stream_top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best sellers kept up to date while labelled sessions stream in."""
    return st.stream_top_sellers(spark, table_path(data_dir, "train_sessions"), k=10)


def stream_session_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training event table ingested from a stream of session records."""
    return st.stream_session_events(spark, table_path(data_dir, "train_sessions"), common.items(spark, data_dir))


def stream_session_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten items for each test session as it arrives."""
    return st.stream_session_recommendations(spark, table_path(data_dir, "test_sessions"), common.train(spark, data_dir), k=10)


STREAM_TOP_SELLERS_SQL = """
WITH sellers AS (SELECT item_bought AS item_id, count(*) AS n FROM train_sessions GROUP BY item_bought)
SELECT CAST(row_number() OVER (ORDER BY n DESC, item_id) AS INTEGER) AS rank, item_id, n AS n_buys
FROM sellers QUALIFY rank <= 10
"""

STREAM_SESSION_EVENTS_SQL = PREPARE_TRAIN_EVENTS_SQL

STREAM_SESSION_RECOMMENDATIONS_SQL = FILL_TOP_SELLERS_SQL
