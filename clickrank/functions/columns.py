"""Scalar column expressions: ids, wall-clock times, market languages, NDCG.

All of them are built-in Spark SQL expressions, so they stay inside the JVM and
within whole-stage code generation where Spark supports it.  Under ANSI mode
parsing uses the ``try_`` variants so that dirty input gives null, not an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A view's event_info is an item id written with decimal digits only.
WHOLE_NUMBER = r"^[0-9]+$"

# Naive wall-clock time left after cutting milliseconds and offset.
WALLCLOCK = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})$"

# Characters cut from the end of an event timestamp: milliseconds and offset, as ".120-0400".
TIMESTAMP_TAIL = 9

# Market prefix (first three characters of a category or domain) to language.
MARKET_LANGUAGES = {"MLB": "pt", "MLM": "es"}

SECONDS_PER_DAY = 86400


def whole_number(text: Column) -> Column:
    """``text`` read as a whole decimal number (a long), or null."""
    return F.when(text.rlike(WHOLE_NUMBER), text.try_cast("bigint"))


def view_item(event: Column) -> Column:
    """The item id of a view event, or null for any other event or an unreadable id."""
    return F.when(event["event_type"] == "view", whole_number(event["event_info"]))


# 1-based start and length of year, month, day, hour, minute and second in the wall-clock text.
WALLCLOCK_FIELDS = [(1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2)]


def wallclock_time(text: Column) -> Column:
    """Event timestamp text as naive wall-clock time, ignoring milliseconds and offset.

    One regular-expression check validates the fixed-width layout; the fields
    are then cut by position, and impossible dates give null.
    """
    body = F.left(text, F.length(text) - TIMESTAMP_TAIL)
    parts = [F.substring(body, start, n).try_cast("int") for start, n in WALLCLOCK_FIELDS]
    return F.when(body.rlike(WALLCLOCK), F.try_make_timestamp_ntz(*parts))


def epoch_seconds(ts: Column) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a naive wall-clock time.

    Computed from the calendar date and time of day, so the result does not
    depend on the session time zone or its daylight-saving rules.
    """
    return (
        F.unix_date(ts.cast("date")).cast("bigint") * F.lit(SECONDS_PER_DAY)
        + F.hour(ts) * 3600
        + F.minute(ts) * 60
        + F.second(ts)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (naive wall-clock times)."""
    return epoch_seconds(end) - epoch_seconds(start)


def wrap_day(seconds: Column) -> Column:
    """Seconds reduced modulo one day into 0..86399, as a pandas timedelta's seconds field."""
    return F.pmod(seconds, F.lit(SECONDS_PER_DAY))


def market_language(code: Column, mapping: dict[str, str] | None = None) -> Column:
    """Language of a category or domain code from its 3-character market prefix.

    Known prefixes map to their language; any other prefix passes through.
    """
    mapping = MARKET_LANGUAGES if mapping is None else mapping
    prefix = F.substring(code, 1, 3)
    out = prefix
    for market, lang in sorted(mapping.items(), reverse=True):
        out = F.when(prefix == market, F.lit(lang)).otherwise(out)
    return out


def vector_language(lang: Column) -> Column:
    """Language of the word vectors used for text in ``lang``: 'pt' for 'pt', else 'es'."""
    return F.when(lang == "pt", F.lit("pt")).otherwise(F.lit("es"))


def dcg(relevances: Column) -> Column:
    """Discounted cumulative gain of relevances in rank order: sum of rel / log2(rank + 1)."""
    return F.aggregate(
        F.transform(relevances, lambda r, i: r.cast("double") / F.log2(i + 2)),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )


def ndcg(relevances: Column) -> Column:
    """DCG divided by the DCG of the same relevances sorted descending; 0 when that is 0."""
    ideal = dcg(F.sort_array(relevances, asc=False))
    return F.when(ideal > 0, dcg(relevances) / ideal).otherwise(F.lit(0.0))


def in_bin(value: Column, lower: float, width: float, bins: int) -> Column:
    """Index of the equal-width bin holding ``value``; the last bin is closed on the right.

    Values outside ``[lower, lower + bins * width]`` give null.
    """
    upper = lower + bins * width
    idx = F.floor((value - F.lit(lower)) / F.lit(width)).cast("int")
    return (
        F.when((value < lower) | (value > upper), F.lit(None).cast("int"))
        .when(value == upper, F.lit(bins - 1))
        .otherwise(F.least(idx, F.lit(bins - 1)))
    )
