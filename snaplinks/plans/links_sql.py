"""Reference SQL (DuckDB dialect) for the link jobs over stored facts and captures."""

from snaplinks.plans.facts_sql import CLASSIFIED_CTE

_NATKEY = r"""regexp_replace(regexp_replace(regexp_replace(xpath, '(\d+)', chr(1) || '00000000000000000000\1', 'g'),
     chr(1) || '0*(\d{20})', chr(1) || '\1', 'g'), '(\D)$', '\1' || chr(1))"""

MENU_ROWS_CTE = CLASSIFIED_CTE + """,
m0 AS (SELECT url, insert_time, xpath, datatype, value, sub_class FROM classified
       WHERE branch = 'menu' AND datatype IN ('href', 'innerHTML', 'text')),
m1 AS (SELECT *, count(*) OVER (PARTITION BY url, insert_time, xpath, value) AS cnt_value,
              count(*) OVER (PARTITION BY url, insert_time, xpath) AS cnt_xpath,
              count(*) OVER (PARTITION BY url, insert_time, sub_class, value) AS cnt_group_value FROM m0),
m2 AS (SELECT *, len(string_split(xpath, '/')) AS depth FROM m1
       WHERE NOT (cnt_group_value >= 2 AND cnt_xpath = 1) AND (cnt_value = 1 OR datatype = 'innerHTML')),
m3 AS (SELECT *, min(depth) OVER (PARTITION BY url, insert_time, sub_class) AS min_depth FROM m2),
lab AS (SELECT url, insert_time, sub_class, string_agg(value, '_' ORDER BY xpath) AS label FROM m3
        WHERE depth = min_depth AND datatype = 'innerHTML' GROUP BY url, insert_time, sub_class),
m4 AS (SELECT m3.*, lab.label FROM m3 JOIN lab USING (url, insert_time, sub_class)),
m5 AS (SELECT *, dense_rank() OVER (PARTITION BY url, insert_time, label ORDER BY """ + _NATKEY + """, xpath) AS key_gp2 FROM m4)"""

MENU_LINKS_SQL = "WITH " + MENU_ROWS_CTE + """
SELECT url, insert_time, '全站分類' AS pivot_class, label AS group_lv2, CAST(key_gp2 AS BIGINT) AS key_gp2,
  coalesce(string_agg(CASE WHEN datatype = 'href' THEN value || '||' END, '' ORDER BY xpath), '') AS href,
  coalesce(string_agg(CASE WHEN datatype = 'innerHTML' THEN value || '||' END, '' ORDER BY xpath), '') AS text
FROM m5 GROUP BY url, insert_time, label, key_gp2"""

MENU_LABEL_HISTORY_SQL = "WITH " + MENU_ROWS_CTE + """,
ml AS (SELECT DISTINCT url, insert_time, label, key_gp2 FROM m5)
SELECT url, label AS group_lv2, min(insert_time) AS first_seen, max(insert_time) AS last_seen,
  CAST(count(DISTINCT insert_time) AS BIGINT) AS n_snapshots, CAST(max(key_gp2) AS BIGINT) AS max_items
FROM ml GROUP BY url, label"""

LINKS_AS_OF_SQL = "WITH " + MENU_ROWS_CTE + """,
pick AS (SELECT url, max(insert_time) AS insert_time FROM page_facts WHERE insert_time <= '202604010000' GROUP BY url)
SELECT url, insert_time, '全站分類' AS pivot_class, label AS group_lv2, CAST(key_gp2 AS BIGINT) AS key_gp2,
  coalesce(string_agg(CASE WHEN datatype = 'href' THEN value || '||' END, '' ORDER BY xpath), '') AS href,
  coalesce(string_agg(CASE WHEN datatype = 'innerHTML' THEN value || '||' END, '' ORDER BY xpath), '') AS text
FROM m5 JOIN pick USING (url, insert_time) GROUP BY url, insert_time, label, key_gp2"""

DEDUPE_SNAPSHOTS_SQL = """
SELECT snap_id, url, site, insert_time, captured_at, html FROM (
  SELECT *, row_number() OVER (PARTITION BY url, insert_time ORDER BY captured_at DESC, snap_id DESC) AS rn
  FROM page_snapshots WHERE http_status = 200 AND html IS NOT NULL AND html <> '')
WHERE rn = 1"""

MARKUP_DEFECTS_SQL = r"""
WITH c AS (SELECT DISTINCT ON (snap_id) snap_id, url, insert_time, html FROM page_snapshots WHERE http_status = 200),
d AS (SELECT *, regexp_replace(regexp_replace(coalesce(html, ''), '(?s)<!--.*?(-->|$)', '', 'g'),
        '(?is)<script\b[^>]*>.*?(</script\s*>|$)', '', 'g') AS c1 FROM c),
e AS (SELECT *, regexp_replace(c1, '(?is)<style\b[^>]*>.*?(</style\s*>|$)', '', 'g') AS clean,
        html IS NULL OR html = '' AS empty FROM d),
f AS (SELECT *, NOT empty AND NOT regexp_matches(clean, '(?i)</body\s*>') AS no_body_close,
        CASE WHEN empty THEN 0 ELSE greatest(len(regexp_extract_all(clean, '(?i)<p[\s>/]')) -
             len(regexp_extract_all(clean, '(?i)</p\s*>')), 0) END AS unclosed_p FROM e)
SELECT snap_id, url, insert_time, empty, no_body_close, CAST(unclosed_p AS BIGINT) AS unclosed_p,
  empty OR no_body_close OR unclosed_p > 0 AS defective FROM f"""

SQL_BY_JOB = {
    "menu_links": MENU_LINKS_SQL,
    "menu_label_history": MENU_LABEL_HISTORY_SQL,
    "links_as_of": LINKS_AS_OF_SQL,
    "dedupe_snapshots": DEDUPE_SNAPSHOTS_SQL,
    "markup_defects": MARKUP_DEFECTS_SQL,
}

STREAM_DEDUPE_SNAPSHOTS_SQL = """
SELECT snap_id, url, site, insert_time, captured_at, arrived_at, http_status, html
FROM (SELECT *, row_number() OVER (PARTITION BY snap_id ORDER BY arrived_at) AS rn FROM page_snapshots) WHERE rn = 1"""

STREAM_MARKUP_ALERTS_SQL = "SELECT * FROM (" + MARKUP_DEFECTS_SQL + ") WHERE defective"

STREAM_CAPTURE_COUNTS_SQL = """
WITH c AS (SELECT DISTINCT snap_id, site, http_status, time_bucket(INTERVAL 1 HOUR, captured_at) AS window_start, arrived_at
           FROM page_snapshots),
k AS (SELECT * FROM c WHERE arrived_at <= window_start + INTERVAL 25 HOURS)
SELECT site, window_start, CAST(count(DISTINCT snap_id) AS BIGINT) AS n_captures,
       CAST(count(DISTINCT CASE WHEN http_status = 200 THEN snap_id END) AS BIGINT) AS n_ok
FROM k GROUP BY site, window_start"""
