"""Helpers for stored HTTP responses. A separate crawler fetches them; the jobs only read its output."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

FETCH_ORDER = ("fetched_at", "download_id")


def filter_by_kind(downloads: DataFrame, kind: str) -> DataFrame:
    """Return the downloads of the given kind."""
    return downloads.filter(col("kind") == kind)


def is_fetch_successful() -> Column:
    """Return whether the response status is HTTP 200. The result is never null."""
    return col("status").eqNullSafe(200)


def content_if_successful(content_col: str) -> Column:
    """Return the `body` or `payload` column, or null for error responses to avoid parsing them."""
    return when(is_fetch_successful(), col(content_col))
