"""Audit documents: a branch's pre-pivot rows of one snapshot as one JSON document."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SNAP = ["url", "insert_time"]


def audit_documents(rows: DataFrame, pivot_table: str, columns: list[str], order: list[str]) -> DataFrame:
    """Per snapshot: {"columns": [...], "index": [0..n-1], "data": [[...], ...]}.

    Rows are ordered by ``order`` and every value is rendered as a string (null stays
    null), so the document has one fixed shape.  One document holds one snapshot's
    rows of one branch (a few thousand at most), never more.
    """
    rec = F.struct(*[F.col(c) for c in order], F.array(*[F.col(c).cast("string") for c in columns]).alias("row"))
    g = rows.groupBy(*SNAP).agg(F.array_sort(F.collect_list(rec)).alias("recs"))
    doc = F.struct(
        F.array(*[F.lit(c) for c in columns]).alias("columns"),
        F.sequence(F.lit(0), F.size("recs") - 1).alias("index"),
        F.col("recs").getField("row").alias("data"),
    )
    return g.select(*SNAP, F.lit(pivot_table).alias("pivot_table"), F.to_json(doc).alias("detail"))
