"""Reference SQL (DuckDB dialect) stating what the fact-store jobs return.

Each constant is a complete query over the stored tables registered as views under
their own names.  Tests run them in DuckDB and compare with the Spark jobs.  The
shared pieces are common table expressions reused by several queries.
"""

# Current facts: latest write per key, then greatest value (null lowest).
CURRENT_FACTS_CTE = """
current_facts AS (
  SELECT url, insert_time, xpath, datatype, group_lv1, group_lv2, sub_xpath, value, written_at
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY url, insert_time, xpath, datatype
      ORDER BY written_at DESC, value DESC NULLS LAST, group_lv1 DESC, group_lv2 DESC, sub_xpath DESC) AS rn
    FROM page_facts)
  WHERE rn = 1
)"""

# Cleaned and classified current facts with the winning rule ids.
CLASSIFIED_CTE = CURRENT_FACTS_CTE + """,
clean_facts AS (
  SELECT * FROM current_facts
  WHERE value IS NOT NULL AND value <> '' AND NOT contains(value, 'javascript') AND datatype <> 'src'
),
exact_rule AS (
  SELECT group_lv1, class_name, rule_id AS class_rule_id FROM (
    SELECT *, row_number() OVER (PARTITION BY group_lv1 ORDER BY rule_id DESC) AS rn
    FROM class_rules WHERE group_lv1 <> '') WHERE rn = 1
),
fragment_hit AS (
  SELECT url, insert_time, xpath, datatype, sub_class, sub_rule_id FROM (
    SELECT f.url, f.insert_time, f.xpath, f.datatype, r.class_name AS sub_class, r.rule_id AS sub_rule_id,
           row_number() OVER (PARTITION BY f.url, f.insert_time, f.xpath, f.datatype ORDER BY r.rule_id DESC) AS rn
    FROM clean_facts f JOIN class_rules r
      ON r.group_lv1 = '' AND r.group_lv2 <> '' AND contains(f.xpath, r.group_lv2)) WHERE rn = 1
),
classified AS (
  SELECT f.url, f.insert_time, f.xpath, f.datatype, f.group_lv1, f.group_lv2, f.sub_xpath, f.value,
         e.class_name, h.sub_class, CASE WHEN h.sub_class IS NOT NULL THEN 'menu' ELSE 'main' END AS branch,
         e.class_rule_id, h.sub_rule_id
  FROM clean_facts f
  LEFT JOIN exact_rule e ON e.group_lv1 = f.group_lv1
  LEFT JOIN fragment_hit h ON h.url = f.url AND h.insert_time = f.insert_time AND h.xpath = f.xpath AND h.datatype = f.datatype
)"""

# Block, list-item and remainder of a path (see snaplinks.functions.paths).
_LV1 = r"'^(.*?)/(?:a|form|h2|h3|h4|img|li|p|span|ul)'"
_LV2 = r"'^(.*/(?:li|ul)(?:\[[^/]*)?)/(?:a|form|h2|h3|h4|img|li|p|span|ul)'"
PATH_GROUPS_CTE_TEMPLATE = (
    "SELECT {x} AS xpath,\n"
    "  CASE WHEN regexp_matches({x}, " + _LV1 + ") THEN regexp_extract({x}, " + _LV1 + ", 1) ELSE {x} END AS exp_group_lv1,\n"
    "  CASE WHEN regexp_matches({x}, " + _LV2 + ") THEN regexp_extract({x}, " + _LV2 + ", 1) ELSE '' END AS exp_group_lv2,\n"
    "  CASE WHEN regexp_matches({x}, " + _LV2 + ") THEN substr({x}, length(regexp_extract({x}, " + _LV2 + ", 1)) + 1)\n"
    "       WHEN regexp_matches({x}, " + _LV1 + ") THEN substr({x}, length(regexp_extract({x}, " + _LV1 + ", 1)) + 2)\n"
    "       ELSE '' END AS exp_sub_xpath"
)

MERGE_LATE_FACTS_SQL = "WITH " + CURRENT_FACTS_CTE + "\nSELECT * FROM current_facts"

CLASSIFY_FACTS_SQL = "WITH " + CLASSIFIED_CTE + """
SELECT url, insert_time, xpath, datatype, group_lv1, group_lv2, sub_xpath, value, class_name, sub_class, branch
FROM classified"""

NATURAL_RANK_SQL = r"""
WITH p AS (SELECT DISTINCT url, insert_time, xpath FROM page_facts),
k AS (
  SELECT *, regexp_replace(
      regexp_replace(regexp_replace(xpath, '(\d+)', chr(1) || '00000000000000000000\1', 'g'),
                     chr(1) || '0*(\d{20})', chr(1) || '\1', 'g'),
      '(\D)$', '\1' || chr(1)) AS nk
  FROM p)
SELECT url, insert_time, xpath,
       CAST(row_number() OVER (PARTITION BY url, insert_time ORDER BY nk, xpath) - 1 AS BIGINT) AS rank
FROM k"""

PATH_GROUPS_SQL = (
    "WITH x AS (SELECT DISTINCT xpath FROM page_facts)\n"
    "SELECT xpath, exp_group_lv1 AS group_lv1, exp_group_lv2 AS group_lv2, exp_sub_xpath AS sub_xpath FROM (\n"
    + PATH_GROUPS_CTE_TEMPLATE.format(x="xpath") + "\n FROM x)"
)

VERIFY_FACT_GROUPS_SQL = (
    "WITH d AS (SELECT f.*, g.exp_group_lv1, g.exp_group_lv2, g.exp_sub_xpath FROM page_facts f JOIN (\n"
    + PATH_GROUPS_CTE_TEMPLATE.format(x="xpath")
    + " FROM (SELECT DISTINCT xpath FROM page_facts)) g USING (xpath)),\n"
    """bad AS (SELECT * FROM d WHERE group_lv1 IS DISTINCT FROM exp_group_lv1
      OR group_lv2 IS DISTINCT FROM exp_group_lv2 OR sub_xpath IS DISTINCT FROM exp_sub_xpath)
SELECT url, insert_time, xpath,
  min({'a': group_lv1, 'b': group_lv2, 'c': sub_xpath}).a AS stored_group_lv1,
  min({'a': group_lv1, 'b': group_lv2, 'c': sub_xpath}).b AS stored_group_lv2,
  min({'a': group_lv1, 'b': group_lv2, 'c': sub_xpath}).c AS stored_sub_xpath,
  any_value(exp_group_lv1) AS expected_group_lv1, any_value(exp_group_lv2) AS expected_group_lv2,
  any_value(exp_sub_xpath) AS expected_sub_xpath, CAST(count(*) AS BIGINT) AS n_rows
FROM bad GROUP BY url, insert_time, xpath"""
)

DUPLICATE_FACTS_SQL = """
WITH k AS (
  SELECT url, insert_time, xpath, datatype, count(*) AS n,
         count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS nv
  FROM page_facts GROUP BY ALL)
SELECT url, insert_time, CAST(sum(n) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_keys,
       CAST(sum(n) - count(*) AS BIGINT) AS n_extra, CAST(sum(CASE WHEN nv >= 2 THEN 1 ELSE 0 END) AS BIGINT) AS n_conflicts
FROM k GROUP BY url, insert_time HAVING sum(n) - count(*) > 0"""

LAZY_CANDIDATES_SQL = r"""
SELECT DISTINCT url, insert_time, xpath, split_part(regexp_extract(xpath, '[^/]+$'), '[', 1) AS last_tag
FROM page_facts
WHERE split_part(regexp_extract(xpath, '[^/]+$'), '[', 1) IN ('div', 'li', 'ui', 'span')"""

UNMATCHED_ROWS_SQL = "WITH " + CLASSIFIED_CTE + """
SELECT url, insert_time, group_lv1, group_lv2, xpath FROM classified
WHERE branch = 'main' AND datatype IN ('href', 'innerHTML', 'text', 'alt') AND (class_name IS NULL OR class_name = '')"""

IGNORED_ROWS_SQL = "WITH " + CLASSIFIED_CTE + """
SELECT url, insert_time, group_lv1, group_lv2, xpath, value FROM classified
WHERE branch = 'main' AND datatype IN ('href', 'innerHTML', 'text', 'alt') AND class_name = 'Ignore'"""

QUARANTINE_FACTS_SQL = (
    "WITH g AS (" + PATH_GROUPS_CTE_TEMPLATE.format(x="xpath") + " FROM (SELECT DISTINCT xpath FROM page_facts)),\n"
    r"""d AS (SELECT f.*, g.exp_group_lv1, g.exp_group_lv2, g.exp_sub_xpath,
    EXISTS (SELECT 1 FROM tag_attributes a WHERE a.datatype = f.datatype) AS known
  FROM page_facts f JOIN g USING (xpath)),
r AS (
  SELECT d.*, 'bad_insert_time' AS reason FROM d
   WHERE NOT coalesce(regexp_matches(insert_time, '^[0-9]{10}00$')
     AND try_strptime(insert_time, '%Y%m%d%H%M') IS NOT NULL, false)
  UNION ALL SELECT d.*, 'unknown_datatype' FROM d WHERE NOT known
  UNION ALL SELECT d.*, 'bad_xpath' FROM d
   WHERE NOT coalesce(regexp_matches(xpath, '^[a-z][a-z0-9-]*(\[([2-9]|[1-9][0-9]+)\])?(/[a-z][a-z0-9-]*(\[([2-9]|[1-9][0-9]+)\])?)*$'), false)
  UNION ALL SELECT d.*, 'stale_groups' FROM d
   WHERE group_lv1 IS DISTINCT FROM exp_group_lv1 OR group_lv2 IS DISTINCT FROM exp_group_lv2
      OR sub_xpath IS DISTINCT FROM exp_sub_xpath)
SELECT url, insert_time, xpath, datatype, group_lv1, group_lv2, sub_xpath, value, written_at, reason FROM r"""
)

PENDING_SNAPSHOTS_SQL = """
SELECT url, insert_time, CAST(count(*) AS BIGINT) AS n_facts FROM page_facts f
WHERE NOT EXISTS (SELECT 1 FROM load_ledger l WHERE l.url = f.url AND l.insert_time = f.insert_time
                  AND l.target = 'links' AND l.status = 'ok')
GROUP BY url, insert_time"""

LATEST_SNAPSHOT_SQL = """
WITH m AS (SELECT url, max(insert_time) AS insert_time FROM page_facts GROUP BY url)
SELECT url, insert_time, CAST(count(*) AS BIGINT) AS n_facts FROM page_facts JOIN m USING (url, insert_time)
GROUP BY url, insert_time"""

SNAPSHOT_QUALITY_SQL = """
SELECT url, insert_time, CAST(count(DISTINCT (xpath, datatype)) AS BIGINT) AS n_facts,
       CAST(NULL AS BOOLEAN) AS has_marker,
       CASE WHEN count(DISTINCT (xpath, datatype)) < 7000 THEN 'too_few' ELSE 'ok' END AS status
FROM page_facts GROUP BY url, insert_time"""

VALIDATE_RULES_SQL = r"""
WITH r AS (SELECT *, count(*) FILTER (WHERE group_lv1 <> '') OVER (PARTITION BY group_lv1) AS n_same FROM class_rules),
steps AS (
  SELECT rule_id, unnest(string_split(group_lv1, '/') || string_split(group_lv2, '/')) AS step FROM class_rules),
sk AS (SELECT DISTINCT rule_id FROM steps WHERE split_part(step, '[', 1) IN
  ('link','br','pre','hr','b','i','u','sup','sub','font','tr','th','td','bgsound','embed','strong','em',
   'map','script','noscript','time','blockquote','area','button','input'))
SELECT rule_id, 'duplicate_exact' AS reason FROM r WHERE group_lv1 <> '' AND n_same > 1
UNION SELECT rule_id, 'both_set' FROM r WHERE group_lv1 <> '' AND group_lv2 <> ''
UNION SELECT rule_id, 'empty_rule' FROM r WHERE group_lv1 = '' AND group_lv2 = ''
UNION SELECT rule_id, 'blank_edge' FROM r WHERE regexp_matches(group_lv1, '^\s|\s$') OR regexp_matches(group_lv2, '^\s|\s$')
UNION SELECT rule_id, 'skipped_tag' FROM sk
UNION SELECT rule_id, 'no_class' FROM r WHERE class_name IS NULL OR class_name = ''"""

ROUTE_PAGES_SQL = """
WITH u AS (SELECT url FROM page_facts UNION SELECT url FROM page_snapshots)
SELECT u.url, (SELECT page_type FROM page_routes r WHERE regexp_matches(u.url, r.pattern) ORDER BY route_id LIMIT 1) AS page_type
FROM u"""

LOAD_STATUS_SQL = """
SELECT url, insert_time, target,
  arg_max(status, (epoch_us(loaded_at), CASE status WHEN 'ok' THEN 3 WHEN 'partial' THEN 2 WHEN 'failed' THEN 1 ELSE 0 END)) AS status,
  CAST(count(*) AS BIGINT) AS attempts, max(loaded_at) AS last_loaded_at,
  arg_max(status, (epoch_us(loaded_at), CASE status WHEN 'ok' THEN 3 WHEN 'partial' THEN 2 WHEN 'failed' THEN 1 ELSE 0 END)) IS DISTINCT FROM 'ok' AS needs_reload
FROM load_ledger GROUP BY url, insert_time, target"""

LATE_FACTS_SQL = """
WITH d AS (SELECT *, strptime(insert_time, '%Y%m%d%H%M')::TIMESTAMP + INTERVAL 1 HOUR AS hour_end FROM page_facts)
SELECT url, insert_time,
  CAST(sum(CASE WHEN epoch_us(written_at::TIMESTAMP) > epoch_us(hour_end) + 3600000000 THEN 1 ELSE 0 END) AS BIGINT) AS n_late,
  CAST(count(*) AS BIGINT) AS n_rows,
  (max(epoch_us(written_at::TIMESTAMP)) - epoch_us(any_value(hour_end))) / 3.6e9 AS max_delay_hours
FROM d GROUP BY url, insert_time
HAVING sum(CASE WHEN epoch_us(written_at::TIMESTAMP) > epoch_us(hour_end) + 3600000000 THEN 1 ELSE 0 END) > 0"""

CAPTURE_GAPS_SQL = """
WITH s AS (SELECT DISTINCT url, insert_time FROM page_facts),
n AS (SELECT url, insert_time AS gap_start, lead(insert_time) OVER (PARTITION BY url ORDER BY insert_time) AS gap_end FROM s)
SELECT url, gap_start, gap_end,
  CAST((epoch(strptime(gap_end, '%Y%m%d%H%M')) - epoch(strptime(gap_start, '%Y%m%d%H%M'))) / 3600 AS BIGINT) AS gap_hours
FROM n WHERE gap_end IS NOT NULL
  AND (epoch(strptime(gap_end, '%Y%m%d%H%M')) - epoch(strptime(gap_start, '%Y%m%d%H%M'))) / 3600 >= 24"""

PREV_CTE = """
snaps AS (SELECT DISTINCT url, insert_time FROM page_facts),
prev AS (SELECT url, insert_time, lag(insert_time) OVER (PARTITION BY url ORDER BY insert_time) AS prev_insert_time FROM snaps)"""

LINK_CHANGES_SQL = "WITH " + CLASSIFIED_CTE + "," + PREV_CTE + """,
l AS (SELECT DISTINCT url, insert_time, value AS href FROM classified WHERE datatype = 'href')
SELECT p.url, p.insert_time, p.prev_insert_time, l.href, 'added' AS change
FROM prev p JOIN l ON l.url = p.url AND l.insert_time = p.insert_time
WHERE p.prev_insert_time IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM l l2 WHERE l2.url = p.url AND l2.insert_time = p.prev_insert_time AND l2.href = l.href)
UNION ALL
SELECT p.url, p.insert_time, p.prev_insert_time, l.href, 'removed'
FROM prev p JOIN l ON l.url = p.url AND l.insert_time = p.prev_insert_time
WHERE NOT EXISTS (SELECT 1 FROM l l2 WHERE l2.url = p.url AND l2.insert_time = p.insert_time AND l2.href = l.href)"""

LINK_LIFETIMES_SQL = "WITH " + CLASSIFIED_CTE + """
SELECT url, value AS href, min(insert_time) AS first_seen, max(insert_time) AS last_seen,
  CAST(count(DISTINCT insert_time) AS BIGINT) AS n_snapshots, CAST(count(DISTINCT xpath) AS BIGINT) AS n_paths
FROM classified WHERE datatype = 'href' GROUP BY url, value"""

TOP_PERSISTENT_LINKS_SQL = "WITH " + CLASSIFIED_CTE + """,
lt AS (SELECT url, value AS href, count(DISTINCT insert_time) AS n_snapshots FROM classified WHERE datatype = 'href' GROUP BY url, value),
r AS (SELECT *, row_number() OVER (PARTITION BY url ORDER BY n_snapshots DESC, href ASC) AS rank FROM lt)
SELECT url, CAST(rank AS BIGINT) AS rank, href, CAST(n_snapshots AS BIGINT) AS n_snapshots FROM r WHERE rank <= 10"""

NEW_BLOCK_REPORT_SQL = "WITH " + CLASSIFIED_CTE + """,
u AS (SELECT * FROM classified WHERE branch = 'main' AND datatype IN ('href', 'innerHTML', 'text', 'alt')
      AND (class_name IS NULL OR class_name = ''))
SELECT url, group_lv1, min(insert_time) AS first_seen, max(insert_time) AS last_seen,
  CAST(count(DISTINCT insert_time) AS BIGINT) AS n_snapshots, CAST(count(*) AS BIGINT) AS n_rows, min(xpath) AS sample_xpath
FROM u GROUP BY url, group_lv1"""

PAGE_STRUCTURE_DRIFT_SQL = "WITH " + PREV_CTE + """,
p AS (SELECT DISTINCT url, insert_time, xpath FROM page_facts),
c AS (
  SELECT pr.url, pr.insert_time, pr.prev_insert_time,
    (SELECT count(*) FROM p WHERE p.url = pr.url AND p.insert_time = pr.insert_time) AS n_paths,
    (SELECT count(*) FROM p WHERE p.url = pr.url AND p.insert_time = pr.insert_time
       AND NOT EXISTS (SELECT 1 FROM p q WHERE q.url = p.url AND q.insert_time = pr.prev_insert_time AND q.xpath = p.xpath)) AS n_added,
    (SELECT count(*) FROM p WHERE p.url = pr.url AND p.insert_time = pr.prev_insert_time
       AND NOT EXISTS (SELECT 1 FROM p q WHERE q.url = p.url AND q.insert_time = pr.insert_time AND q.xpath = p.xpath)) AS n_removed
  FROM prev pr WHERE pr.prev_insert_time IS NOT NULL)
SELECT url, insert_time, prev_insert_time, CAST(n_paths AS BIGINT) AS n_paths, CAST(n_added AS BIGINT) AS n_added,
  CAST(n_removed AS BIGINT) AS n_removed,
  CAST(n_paths - n_added AS DOUBLE) / (n_paths + n_removed) AS jaccard
FROM c"""

FACT_CHANGES_SQL = "WITH " + CURRENT_FACTS_CTE + "," + PREV_CTE + """,
cur AS (SELECT p.url, p.insert_time, p.prev_insert_time, f.xpath, f.datatype, f.value
        FROM prev p JOIN current_facts f ON f.url = p.url AND f.insert_time = p.insert_time WHERE p.prev_insert_time IS NOT NULL),
old AS (SELECT p.url, p.insert_time, p.prev_insert_time, f.xpath, f.datatype, f.value
        FROM prev p JOIN current_facts f ON f.url = p.url AND f.insert_time = p.prev_insert_time)
SELECT coalesce(c.url, o.url) AS url, coalesce(c.insert_time, o.insert_time) AS insert_time,
  coalesce(c.prev_insert_time, o.prev_insert_time) AS prev_insert_time,
  coalesce(c.xpath, o.xpath) AS xpath, coalesce(c.datatype, o.datatype) AS datatype,
  CASE WHEN o.xpath IS NULL THEN 'added' WHEN c.xpath IS NULL THEN 'removed' ELSE 'changed' END AS change,
  o.value AS old_value, c.value AS new_value
FROM cur c FULL OUTER JOIN old o
  ON c.url = o.url AND c.insert_time = o.insert_time AND c.xpath = o.xpath AND c.datatype = o.datatype
WHERE o.xpath IS NULL OR c.xpath IS NULL OR c.value IS DISTINCT FROM o.value"""

FACT_VALUE_HISTORY_SQL = "WITH " + CURRENT_FACTS_CTE + """,
snaps AS (SELECT url, insert_time, row_number() OVER (PARTITION BY url ORDER BY insert_time) AS sn
          FROM (SELECT DISTINCT url, insert_time FROM page_facts)),
d AS (SELECT f.url, f.xpath, f.datatype, f.value, f.insert_time, s.sn FROM current_facts f JOIN snaps s USING (url, insert_time)),
b AS (SELECT *, CASE WHEN lag(sn) OVER w = sn - 1 AND lag(value) OVER w IS NOT DISTINCT FROM value THEN 0 ELSE 1 END AS brk
      FROM d WINDOW w AS (PARTITION BY url, xpath, datatype ORDER BY sn)),
r AS (SELECT *, sum(brk) OVER (PARTITION BY url, xpath, datatype ORDER BY sn ROWS UNBOUNDED PRECEDING) AS run FROM b),
g AS (SELECT url, xpath, datatype, run, min(insert_time) AS valid_from, max(sn) AS last_sn, any_value(value) AS value
      FROM r GROUP BY url, xpath, datatype, run)
SELECT g.url, g.xpath, g.datatype, g.valid_from, s.insert_time AS valid_to, g.value
FROM g LEFT JOIN snaps s ON s.url = g.url AND s.sn = g.last_sn + 1"""

RULE_COVERAGE_SQL = "WITH " + CLASSIFIED_CTE + """,
cr AS (SELECT class_rule_id AS rule_id, url, insert_time FROM classified WHERE class_rule_id IS NOT NULL
       UNION ALL SELECT sub_rule_id, url, insert_time FROM classified WHERE sub_rule_id IS NOT NULL),
a AS (SELECT rule_id, count(*) AS n_facts, count(DISTINCT (url, insert_time)) AS n_snapshots,
             count(DISTINCT url) AS n_urls, max(insert_time) AS last_seen FROM cr GROUP BY rule_id)
SELECT r.rule_id, CASE WHEN r.group_lv1 <> '' THEN 'exact' WHEN r.group_lv2 <> '' THEN 'fragment' ELSE 'none' END AS kind,
  r.class_name, CAST(coalesce(a.n_facts, 0) AS BIGINT) AS n_facts, CAST(coalesce(a.n_snapshots, 0) AS BIGINT) AS n_snapshots,
  CAST(coalesce(a.n_urls, 0) AS BIGINT) AS n_urls, a.last_seen
FROM class_rules r LEFT JOIN a USING (rule_id)"""

OUTBOUND_HOSTS_SQL = "WITH " + CLASSIFIED_CTE + """,
h AS (SELECT url, insert_time, value AS href, lower(regexp_extract(value, '://([^/?#]*)', 1)) AS host,
             lower(regexp_extract(url, '://([^/?#]*)', 1)) AS own
      FROM classified WHERE datatype = 'href' AND contains(value, '://'))
SELECT url, insert_time, host, CAST(count(DISTINCT href) AS BIGINT) AS n_links, any_value(host = own) AS internal
FROM h GROUP BY url, insert_time, host"""

_ROUTE_OF_TARGET = """coalesce((SELECT page_type FROM page_routes r WHERE regexp_matches(target, r.pattern) ORDER BY route_id LIMIT 1), 'unknown')"""

LINK_TARGETS_BY_TYPE_SQL = "WITH " + CLASSIFIED_CTE + """,
h AS (SELECT url, insert_time, value AS href, regexp_extract(value, '^([^?#]*)', 1) AS target FROM classified WHERE datatype = 'href'),
t AS (SELECT *, """ + _ROUTE_OF_TARGET + """ AS page_type FROM h)
SELECT url, insert_time, page_type, CAST(count(DISTINCT target) AS BIGINT) AS n_targets, CAST(count(DISTINCT href) AS BIGINT) AS n_links
FROM t GROUP BY url, insert_time, page_type"""

CRAWL_FRONTIER_SQL = "WITH " + CLASSIFIED_CTE + """,
h AS (SELECT url, insert_time, regexp_extract(value, '^([^?#]*)', 1) AS target FROM classified WHERE datatype = 'href'),
t AS (SELECT target, min(insert_time) AS first_seen, count(DISTINCT url) AS n_sources FROM h GROUP BY target),
ty AS (SELECT *, """ + _ROUTE_OF_TARGET + """ AS page_type FROM t)
SELECT target, page_type, first_seen, CAST(n_sources AS BIGINT) AS n_sources FROM ty
WHERE page_type <> 'unknown' AND target NOT IN (SELECT url FROM page_facts UNION SELECT url FROM page_snapshots)"""

LINK_QUERY_PARAMS_SQL = "WITH " + CLASSIFIED_CTE + """,
h AS (SELECT url, insert_time, value AS href, regexp_extract(value, '^[^?]*\\?([^#]*)', 1) AS q
      FROM classified WHERE datatype = 'href' AND contains(value, '?')),
p AS (SELECT url, insert_time, href, split_part(unnest(string_split(q, '&')), '=', 1) AS name FROM h)
SELECT url, insert_time, name, CAST(count(DISTINCT href) AS BIGINT) AS n_links FROM p WHERE name <> ''
GROUP BY url, insert_time, name"""

IMAGE_ALT_AUDIT_SQL = "WITH " + CURRENT_FACTS_CTE + """,
i AS (SELECT url, insert_time, xpath,
        bool_or(datatype = 'alt' AND value IS NOT NULL AND NOT regexp_matches(value, '^[\\s\\p{Z}\\x{85}\\x{feff}]*$')) AS ok
      FROM current_facts WHERE split_part(regexp_extract(xpath, '[^/]+$'), '[', 1) = 'img'
      GROUP BY url, insert_time, xpath)
SELECT url, insert_time, CAST(count(*) AS BIGINT) AS n_images, CAST(sum(CASE WHEN ok THEN 0 ELSE 1 END) AS BIGINT) AS n_missing_alt
FROM i GROUP BY url, insert_time"""

SECTION_HEADINGS_SQL = "WITH " + CLASSIFIED_CTE + """
SELECT url, insert_time, class_name, xpath, datatype, value FROM classified
WHERE branch = 'main' AND datatype IN ('text', 'innerHTML') AND class_name IS NOT NULL AND class_name <> ''
  AND class_name <> 'Ignore' AND (suffix(sub_xpath, 'h3') OR suffix(sub_xpath, 'h4'))"""

SITE_DAILY_SUMMARY_SQL = "WITH " + CLASSIFIED_CTE + """,
v AS (SELECT regexp_extract(url, '://([^/]*)', 1) AS host, substr(insert_time, 1, 8) AS day,
             count(DISTINCT (url, insert_time)) AS n_snapshots, count(DISTINCT url) AS n_urls, count(*) AS n_rows
      FROM page_facts GROUP BY 1, 2),
l AS (SELECT regexp_extract(url, '://([^/]*)', 1) AS host, substr(insert_time, 1, 8) AS day, count(DISTINCT value) AS n_hrefs
      FROM classified WHERE datatype = 'href' GROUP BY 1, 2)
SELECT v.host, v.day, CAST(n_snapshots AS BIGINT) AS n_snapshots, CAST(n_urls AS BIGINT) AS n_urls,
  CAST(n_rows AS BIGINT) AS n_rows, CAST(coalesce(n_hrefs, 0) AS BIGINT) AS n_hrefs
FROM v LEFT JOIN l USING (host, day)"""

VALIDATE_ATTRIBUTE_CONFIG_SQL = """
WITH a AS (SELECT *, count(*) OVER (PARTITION BY tag, datatype) AS n_dt, count(*) OVER (PARTITION BY tag, attr_pos) AS n_pos,
  count(*) OVER (PARTITION BY tag) AS n, min(attr_pos) OVER (PARTITION BY tag) AS mn, max(attr_pos) OVER (PARTITION BY tag) AS mx
  FROM tag_attributes),
nd AS (SELECT tag, count(DISTINCT attr_pos) AS nd FROM tag_attributes GROUP BY tag),
b AS (SELECT a.*, nd.nd FROM a JOIN nd USING (tag))
SELECT tag, attr_pos, 'duplicate_datatype' AS reason FROM b WHERE n_dt > 1
UNION SELECT tag, attr_pos, 'duplicate_position' FROM b WHERE n_pos > 1
UNION SELECT tag, attr_pos, 'position_gap' FROM b WHERE NOT (mn = 1 AND mx = n AND nd = n)
UNION SELECT tag, attr_pos, 'unknown_datatype' FROM b
  WHERE datatype NOT IN ('innerHTML', 'href', 'text', 'alt', 'src', 'title', 'class')
UNION SELECT tag, attr_pos, 'bad_tag' FROM b WHERE NOT regexp_matches(tag, '^[a-z][a-z0-9-]*$')"""

SQL_BY_JOB = {
    "merge_late_facts": MERGE_LATE_FACTS_SQL,
    "classify_facts": CLASSIFY_FACTS_SQL,
    "natural_rank": NATURAL_RANK_SQL,
    "path_groups": PATH_GROUPS_SQL,
    "verify_fact_groups": VERIFY_FACT_GROUPS_SQL,
    "duplicate_facts": DUPLICATE_FACTS_SQL,
    "lazy_candidates": LAZY_CANDIDATES_SQL,
    "unmatched_rows": UNMATCHED_ROWS_SQL,
    "ignored_rows": IGNORED_ROWS_SQL,
    "quarantine_facts": QUARANTINE_FACTS_SQL,
    "pending_snapshots": PENDING_SNAPSHOTS_SQL,
    "latest_snapshot": LATEST_SNAPSHOT_SQL,
    "snapshot_quality": SNAPSHOT_QUALITY_SQL,
    "validate_rules": VALIDATE_RULES_SQL,
    "route_pages": ROUTE_PAGES_SQL,
    "load_status": LOAD_STATUS_SQL,
    "late_facts": LATE_FACTS_SQL,
    "capture_gaps": CAPTURE_GAPS_SQL,
    "link_changes": LINK_CHANGES_SQL,
    "link_lifetimes": LINK_LIFETIMES_SQL,
    "top_persistent_links": TOP_PERSISTENT_LINKS_SQL,
    "new_block_report": NEW_BLOCK_REPORT_SQL,
    "page_structure_drift": PAGE_STRUCTURE_DRIFT_SQL,
    "fact_changes": FACT_CHANGES_SQL,
    "fact_value_history": FACT_VALUE_HISTORY_SQL,
    "rule_coverage": RULE_COVERAGE_SQL,
    "outbound_hosts": OUTBOUND_HOSTS_SQL,
    "link_targets_by_type": LINK_TARGETS_BY_TYPE_SQL,
    "crawl_frontier": CRAWL_FRONTIER_SQL,
    "link_query_params": LINK_QUERY_PARAMS_SQL,
    "image_alt_audit": IMAGE_ALT_AUDIT_SQL,
    "section_headings": SECTION_HEADINGS_SQL,
    "site_daily_summary": SITE_DAILY_SUMMARY_SQL,
    "validate_attribute_config": VALIDATE_ATTRIBUTE_CONFIG_SQL,
}

STREAM_NEW_BLOCKS_SQL = """
WITH r AS (
  SELECT f.url, f.group_lv1, f.insert_time, f.written_at FROM page_facts f
  LEFT JOIN (SELECT group_lv1, class_name FROM (
      SELECT *, row_number() OVER (PARTITION BY group_lv1 ORDER BY rule_id DESC) AS rn FROM class_rules WHERE group_lv1 <> '')
    WHERE rn = 1) e ON e.group_lv1 = f.group_lv1
  WHERE f.value IS NOT NULL AND f.value <> '' AND NOT contains(f.value, 'javascript')
    AND f.datatype IN ('href', 'innerHTML', 'text', 'alt')
    AND NOT EXISTS (SELECT 1 FROM class_rules q WHERE q.group_lv1 = '' AND q.group_lv2 <> '' AND contains(f.xpath, q.group_lv2))
    AND (e.class_name IS NULL OR e.class_name = ''))
SELECT url, group_lv1, min(insert_time) AS first_seen, min(written_at) AS first_written FROM r GROUP BY url, group_lv1"""

SHIFTED_BLOCK_RULES_SQL = "WITH " + CLASSIFIED_CTE + "," + PREV_CTE + """,
m AS (SELECT * FROM classified WHERE branch = 'main'),
blocks AS (SELECT url, insert_time, group_lv1, any_value(class_name) AS class_name FROM m GROUP BY ALL),
links AS (SELECT DISTINCT url, insert_time, group_lv1, value AS href FROM m WHERE datatype = 'href'),
sizes AS (SELECT url, insert_time, group_lv1, count(*) AS n FROM links GROUP BY ALL),
b AS (SELECT * FROM blocks WHERE class_name IS NULL OR class_name = ''),
a AS (SELECT p.url, p.insert_time AS later, k.group_lv1 AS old_group_lv1, k.class_name, k.insert_time AS old_time
      FROM prev p JOIN blocks k ON k.url = p.url AND k.insert_time = p.prev_insert_time
      WHERE k.class_name IS NOT NULL AND k.class_name <> '' AND k.class_name <> 'Ignore'
        AND NOT EXISTS (SELECT 1 FROM blocks x WHERE x.url = p.url AND x.insert_time = p.insert_time AND x.group_lv1 = k.group_lv1)),
pairs AS (
  SELECT b.url, b.insert_time, b.group_lv1, a.old_group_lv1, a.class_name,
    (SELECT count(*) FROM links lb JOIN links la ON la.href = lb.href
      WHERE lb.url = b.url AND lb.insert_time = b.insert_time AND lb.group_lv1 = b.group_lv1
        AND la.url = a.url AND la.insert_time = a.old_time AND la.group_lv1 = a.old_group_lv1) AS inter,
    coalesce((SELECT n FROM sizes s WHERE s.url = b.url AND s.insert_time = b.insert_time AND s.group_lv1 = b.group_lv1), 0) AS nb,
    coalesce((SELECT n FROM sizes s WHERE s.url = a.url AND s.insert_time = a.old_time AND s.group_lv1 = a.old_group_lv1), 0) AS na
  FROM b JOIN a ON a.url = b.url AND a.later = b.insert_time),
scored AS (SELECT *, CASE WHEN na + nb - inter = 0 THEN 0.0 ELSE CAST(inter AS DOUBLE) / (na + nb - inter) END AS score FROM pairs),
best AS (SELECT *, row_number() OVER (PARTITION BY url, insert_time, group_lv1 ORDER BY score DESC, old_group_lv1) AS rn
         FROM scored WHERE score >= 0.5)
SELECT url, insert_time, group_lv1, old_group_lv1, class_name, score FROM best WHERE rn = 1"""

SQL_BY_JOB["shifted_block_rules"] = SHIFTED_BLOCK_RULES_SQL
