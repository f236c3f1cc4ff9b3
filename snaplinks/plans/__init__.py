"""Jobs over the stored tables: each takes (spark, root) and returns a DataFrame.

``root`` is the folder holding the tables as ``<name>.parquet``.  Jobs are lazy;
nothing runs until the caller writes or collects the result.
"""
