"""Readers of raw inputs and writers of results."""

from clickrank.sources.tables import (
    load_table,
    read_catalog,
    read_session_risk,
    read_sessions,
    read_word_vectors,
    table_path,
)

__all__ = [
    "load_table",
    "read_catalog",
    "read_session_risk",
    "read_sessions",
    "read_word_vectors",
    "table_path",
]
