"""Page types by URL pattern.

A few patterns are tried in turn on every address.  Of a large route table, each pattern is
filed under the rarest short text that every address it matches must contain; only patterns
whose text occurs in an address are tried on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplinks.config import CONFIG_INLINE_LIMIT
from snaplinks.operators.common import ConfigTooLarge, bounded_rows, broadcast_if_small, first_match

# Length of the texts that patterns are filed under.
GRAM = 6


def grams(text: Column) -> Column:
    """The distinct pieces of ``GRAM`` characters of a text."""
    last = F.length(text) - GRAM + 1
    pieces = F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))), lambda i: F.substr(text, i, F.lit(GRAM)))
    return F.array_distinct(F.when(last >= 1, pieces).otherwise(F.array().cast("array<string>")))


def required_texts(pattern: Column) -> Column:
    """Literal texts that every match of a regular expression contains.

    Only the part before the first group counts, without characters that may be absent.
    Patterns with alternatives, flags, quotations or escaped backslashes give none.
    """
    text = pattern
    for construct, instead in (
        (r"(?<!\\)\[\^?\]?(\\.|[^\]\\])*\]", "\n."),
        (r"(?s)(?<!\\)\(.*", "\n"),
        (r"(\\.|[^\\])([*?]|\{[^}]*\}?)[?+]?", "\n"),
        (r"\\[A-Za-z0-9]|(?<!\\)[.^$+]", "\n"),
        (r"\\(.)", "$1"),
    ):
        text = F.regexp_replace(text, construct, instead)
    unclear = pattern.rlike(r"[|]|\(\?|\\[QE\\]")
    return F.when(unclear, F.array().cast("array<string>")).otherwise(F.split(text, "\n"))


def _filed_matches(addresses: DataFrame, routes: DataFrame) -> DataFrame:
    """The page type of each distinct address that a pattern of a large route table matches."""
    texts = F.array_distinct(F.flatten(F.transform(required_texts(F.col("pattern")), grams)))
    filed = routes.select("route_id", "page_type", "pattern", F.explode_outer(texts).alias("gram"))
    uses = filed.groupBy("gram").agg(F.count(F.lit(1)).alias("uses"))
    rarest = filed.join(uses, "gram", "left").groupBy("route_id", "page_type", "pattern").agg(F.min(F.struct("uses", "gram")).alias("file"))
    rarest = rarest.select("route_id", "page_type", "pattern", "file.gram")
    by_gram = addresses.select("_address", F.explode(grams(F.col("_address"))).alias("gram"))
    tried = by_gram.join(broadcast_if_small(rarest.where("gram is not null")), "gram").drop("gram")
    # Patterns without such a text are tried on every address.
    others = addresses.join(broadcast_if_small(rarest.where("gram is null").drop("gram")), F.expr("_address rlike pattern"))
    found = tried.where(F.expr("_address rlike pattern")).unionByName(others)
    return found.groupBy("_address").agg(F.min(F.struct("route_id", "page_type")).alias("route")).select("_address", F.col("route.page_type").alias("page_type"))


def with_page_type(rows: DataFrame, routes: DataFrame, target: str, default: str | None = None) -> DataFrame:
    """Add page_type: that of the route with the least route_id whose pattern matches ``target``.

    Patterns are regular expressions that carry their own anchors and are matched
    case-sensitively anywhere in the value.  A small route table is inlined as an ordered
    ``CASE WHEN`` chain with literal patterns, which Spark compiles once per task; a large
    one is matched once per distinct value.
    """
    missing = F.lit(default).cast("string")
    try:
        small = sorted(bounded_rows(routes.select("route_id", "page_type", "pattern"), CONFIG_INLINE_LIMIT), key=lambda r: r["route_id"])
    except ConfigTooLarge:
        found = _filed_matches(rows.select(F.col(target).alias("_address")).where("_address is not null").distinct(), routes)
        typed = rows.join(found, F.col(target) == F.col("_address"), "left").drop("_address")
        return typed.withColumn("page_type", F.coalesce("page_type", missing))
    conditions = [(F.col(target).rlike(r["pattern"]), F.lit(r["page_type"])) for r in small]
    return rows.withColumn("page_type", first_match(conditions, missing) if conditions else missing)


def route_pages(urls: DataFrame, routes: DataFrame) -> DataFrame:
    """One row per distinct url with its page type (null when no pattern matches)."""
    return with_page_type(urls.select("url").distinct(), routes, "url")
