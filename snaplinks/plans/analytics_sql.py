"""Reference SQL (DuckDB dialect) for the exact analytics jobs."""

from snaplinks.plans.facts_sql import CLASSIFIED_CTE, CURRENT_FACTS_CTE

SNAPSHOT_SIZE_QUANTILES_SQL = """
WITH s AS (SELECT url, insert_time, count(*) AS n FROM page_facts GROUP BY url, insert_time),
r AS (SELECT *, row_number() OVER (PARTITION BY url ORDER BY n) AS pos, count(*) OVER (PARTITION BY url) AS cnt FROM s)
SELECT url, CAST(any_value(cnt) AS BIGINT) AS n_snapshots,
  CAST(max(CASE WHEN pos = greatest(ceil(0.5 * cnt), 1) THEN n END) AS BIGINT) AS p50,
  CAST(max(CASE WHEN pos = greatest(ceil(0.9 * cnt), 1) THEN n END) AS BIGINT) AS p90
FROM r GROUP BY url"""

FREQUENT_HREFS_SQL = "WITH " + CLASSIFIED_CTE + """,
n AS (SELECT count(*) AS n FROM (SELECT DISTINCT url, insert_time FROM page_facts)),
c AS (SELECT value AS href, count(DISTINCT (url, insert_time)) AS n_snapshots FROM classified WHERE datatype = 'href' GROUP BY value)
SELECT href, CAST(n_snapshots AS BIGINT) AS n_snapshots FROM c, n WHERE n_snapshots >= 0.01 * n.n"""

NEAR_DUPLICATE_SNAPSHOTS_SQL = "WITH " + CURRENT_FACTS_CTE + """,
t AS (SELECT DISTINCT url, insert_time, xpath, datatype, value, value IS NULL AS isnull FROM current_facts),
sz AS (SELECT url, insert_time, count(*) AS n FROM t GROUP BY url, insert_time),
i AS (SELECT a.url, a.insert_time AS insert_time_a, b.insert_time AS insert_time_b, count(*) AS inter
      FROM t a JOIN t b ON a.url = b.url AND a.insert_time < b.insert_time AND a.xpath = b.xpath
        AND a.datatype = b.datatype AND a.value IS NOT DISTINCT FROM b.value
      GROUP BY 1, 2, 3)
SELECT i.url, insert_time_a, insert_time_b, CAST(inter AS DOUBLE) / (sa.n + sb.n - inter) AS similarity
FROM i JOIN sz sa ON sa.url = i.url AND sa.insert_time = i.insert_time_a
       JOIN sz sb ON sb.url = i.url AND sb.insert_time = i.insert_time_b
WHERE CAST(inter AS DOUBLE) / (sa.n + sb.n - inter) >= 0.8"""

SITE_CLICK_DEPTH_SQL = "WITH RECURSIVE " + CLASSIFIED_CTE + """,
nodes AS (SELECT DISTINCT url FROM page_facts),
edges AS (SELECT DISTINCT c.url AS src, regexp_extract(c.value, '^([^?#]*)', 1) AS dst FROM classified c
          WHERE c.datatype = 'href' AND regexp_extract(c.value, '^([^?#]*)', 1) IN (SELECT url FROM nodes)),
roots AS (SELECT url FROM nodes n WHERE (SELECT page_type FROM page_routes r WHERE regexp_matches(n.url, r.pattern)
          ORDER BY route_id LIMIT 1) = 'home_page'),
bfs(url, depth) AS (SELECT url, 0 FROM roots UNION SELECT e.dst, b.depth + 1 FROM bfs b JOIN edges e ON e.src = b.url
                    WHERE b.depth < 50)
SELECT url, CAST(min(depth) AS BIGINT) AS depth FROM bfs GROUP BY url"""

SQL_BY_JOB = {
    "snapshot_size_quantiles": SNAPSHOT_SIZE_QUANTILES_SQL,
    "frequent_hrefs": FREQUENT_HREFS_SQL,
    "near_duplicate_snapshots": NEAR_DUPLICATE_SNAPSHOTS_SQL,
    "site_click_depth": SITE_CLICK_DEPTH_SQL,
}
