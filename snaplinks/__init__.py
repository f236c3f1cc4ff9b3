"""snaplinks: turn captured shop pages into classified link tables with Spark.

The library flattens HTML snapshots into element-path facts, classifies the facts
into page sections with a hand-kept rule table, names the sections from the page's
own headings and menus, and pivots them to one row per link item.  Around that core
it offers fact-store maintenance (late and repeated writes, quarantine), snapshot
bookkeeping (pending, latest, quality gates), history and change reports, link
analytics, sketches and Structured Streaming versions of the ingest jobs.

Every job is a DataFrame transformation; see ``snaplinks.plans`` for the jobs that
read the stored tables and ``snaplinks.operators`` for the building blocks.
"""

__all__ = ["config", "session"]
