"""Writers for fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_facts(facts: DataFrame, path: str) -> None:
    """Append facts to a fact table partitioned by insert_time, one row per key.

    Writes repeated within the batch collapse to the latest one per (url,
    insert_time, xpath, datatype); readers of a table fed by several batches merge
    them with the same rule (``merge_facts``), so appending a batch twice changes
    nothing they see.
    """
    from snaplinks.operators.facts import merge_facts

    merge_facts(facts).write.mode("append").partitionBy("insert_time").parquet(path)
