"""Column expressions over URLs and link values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def host_of(url) -> Column:
    """Text after '://' up to the next '/' (the site host of a page address)."""
    return F.regexp_extract(_col(url), r"://([^/]*)", 1)


def link_host(value) -> Column:
    """Host of a link: after the first '://' up to '/', '?', '#' or the end, lower-cased."""
    return F.lower(F.regexp_extract(_col(value), r"://([^/?#]*)", 1))


def cut_query(value) -> Column:
    """The link without everything from its first '?' or '#'."""
    return F.regexp_extract(_col(value), r"^([^?#]*)", 1)


def split_query(value) -> tuple[Column, Column]:
    """Cut a value at its first '?': (head, tail); the tail is '' without a '?'."""
    v = _col(value)
    head = F.substring_index(v, "?", 1)
    tail = F.coalesce(F.get(F.split(v, "[?]", 2), 1), F.lit(""))
    return head, tail


def query_string(value) -> Column:
    """Text after the first '?' up to the first following '#' or the end."""
    return F.regexp_extract(_col(value), r"^[^?]*\?([^#]*)", 1)


def hour_key(ts) -> Column:
    """Snapshot key ``yyyyMMddHH00`` of a timestamp, in UTC."""
    return F.date_format(F.to_utc_timestamp(_col(ts), F.current_timezone()), "yyyyMMddHH00")


def hour_start(insert_time) -> Column:
    """The UTC instant a ``yyyyMMddHH00`` key stands for (null when not a real hour)."""
    t = _col(insert_time)
    return F.try_to_timestamp(F.concat(t, F.lit("+0000")), F.lit("yyyyMMddHHmmZ"))


def hour_floor(ts) -> Column:
    """Start of the UTC hour that contains a timestamp."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / 3600) * 3600)
