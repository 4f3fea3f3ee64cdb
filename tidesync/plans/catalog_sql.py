"""Reference SQL (DuckDB dialect) for the catalog jobs, used by the tests to
check the Spark plans on the same tables. Each constant states, in plain SQL,
what one job returns; the tables are visible as views under their own names.
"""

# Cleaned lines of the newest file: NULL keys dropped, repeated lines once,
# ``acc`` the accepted products, ``conf`` the conflicted ones.
NEWEST_SNAPSHOT = """
WITH f AS (SELECT feed_file, snapshot_ts FROM catalog_feed ORDER BY snapshot_ts DESC LIMIT 1),
lines AS (SELECT c.* FROM catalog_feed c WHERE c.feed_file = (SELECT feed_file FROM f)),
d AS (SELECT DISTINCT product_id, supplier_code, sku, name, description, category, unit_price, size, color
      FROM lines WHERE product_id IS NOT NULL),
k AS (SELECT product_id, count(*) AS versions FROM d GROUP BY product_id),
acc AS (SELECT d.* FROM d JOIN k USING (product_id) WHERE k.versions = 1),
conf AS (SELECT product_id FROM k WHERE versions > 1)
"""

_DIFF = """(
 s.supplier_code IS DISTINCT FROM t.supplier_code OR s.sku IS DISTINCT FROM t.sku OR s.name IS DISTINCT FROM t.name
 OR s.description IS DISTINCT FROM t.description OR s.category IS DISTINCT FROM t.category
 OR s.unit_price IS DISTINCT FROM t.unit_price OR s.size IS DISTINCT FROM t.size OR s.color IS DISTINCT FROM t.color)"""

_BAND = "CASE WHEN {p} IS NULL THEN NULL WHEN {p} < 10 THEN 'low' WHEN {p} < 100 THEN 'mid' ELSE 'high' END"

_SYNC_BODY = """
SELECT s.product_id, 'insert' AS action, s.supplier_code, s.sku, s.name, s.description, s.category, s.unit_price,
       s.size, s.color, {band_s} AS price_band, (SELECT snapshot_ts FROM f) AS created, CAST(NULL AS TIMESTAMP) AS modified
FROM acc s WHERE s.product_id NOT IN (SELECT product_id FROM product_catalog WHERE product_id IS NOT NULL)
UNION ALL
SELECT s.product_id, 'update', s.supplier_code, s.sku, s.name, s.description, s.category, s.unit_price, s.size, s.color,
       {band_s}, t.created, t.modified
FROM acc s JOIN product_catalog t USING (product_id) WHERE {diff}
UNION ALL
SELECT t.product_id, 'delete', t.supplier_code, t.sku, t.name, t.description, t.category, t.unit_price, t.size, t.color,
       t.price_band, t.created, t.modified
FROM product_catalog t
WHERE t.product_id NOT IN (SELECT product_id FROM acc) AND t.product_id NOT IN (SELECT product_id FROM conf)
  {delete_extra}
"""


def _sync(diff: str = _DIFF, delete_extra: str = "") -> str:
    return NEWEST_SNAPSHOT + _SYNC_BODY.format(band_s=_BAND.format(p="s.unit_price"), diff=diff, delete_extra=delete_extra)


CATALOG_FEED_SYNC_SQL = _sync()

CATALOG_SYNC_IGNORE_DESCRIPTION_SQL = _sync(diff=_DIFF.replace("s.description IS DISTINCT FROM t.description OR", ""))

_COLLATED_DIFF = "(" + " OR ".join(
    [f"lower(rtrim(s.{c}, ' ')) IS DISTINCT FROM lower(rtrim(t.{c}, ' '))" for c in ("supplier_code", "sku", "name", "description", "category", "color")]
    + ["s.unit_price IS DISTINCT FROM t.unit_price", "s.size IS DISTINCT FROM t.size"]
) + ")"

CATALOG_COLLATED_SYNC_SQL = _sync(diff=_COLLATED_DIFF)

SUPPLIER_SCOPED_SYNC_SQL = _sync(delete_extra="AND t.supplier_code IN (SELECT supplier_code FROM acc WHERE supplier_code IS NOT NULL)")

CHANGE_SUMMARY_SQL = NEWEST_SNAPSHOT + f"""
, cls AS (
  SELECT 'insert' AS action, count(*) AS n FROM acc WHERE product_id NOT IN (SELECT product_id FROM product_catalog)
  UNION ALL SELECT 'update', count(*) FROM acc s JOIN product_catalog t USING (product_id) WHERE {_DIFF}
  UNION ALL SELECT 'noop', count(*) FROM acc s JOIN product_catalog t USING (product_id) WHERE NOT {_DIFF}
  UNION ALL SELECT 'delete', count(*) FROM product_catalog t
     WHERE t.product_id NOT IN (SELECT product_id FROM acc) AND t.product_id NOT IN (SELECT product_id FROM conf)
  UNION ALL SELECT 'conflict', count(*) FROM conf)
SELECT action, CAST(n AS BIGINT) AS rows FROM cls
"""

_COLS = ["supplier_code", "sku", "name", "description", "category", "unit_price", "size", "color"]


def _changed_rows(expr: str) -> str:
    arr = ", ".join(f"CASE WHEN {expr.format(c=c)} THEN '{c}' END" for c in _COLS)
    return NEWEST_SNAPSHOT + f"""
, x AS (SELECT s.product_id, list_filter([{arr}], lambda v: v IS NOT NULL) AS changed_columns
        FROM acc s JOIN product_catalog t USING (product_id))
SELECT product_id, changed_columns FROM x WHERE len(changed_columns) > 0
"""


CHANGED_ROWS_SQL = _changed_rows("s.{c} IS DISTINCT FROM t.{c}")
CHANGED_ROWS_STRICT_SQL = _changed_rows("coalesce(s.{c} <> t.{c}, false)")
CHANGED_ROWS_COLLATED_SQL = _changed_rows("(CASE WHEN '{c}' IN ('unit_price', 'size') THEN s.{c}::VARCHAR IS DISTINCT FROM t.{c}::VARCHAR "
                                          "ELSE lower(rtrim(s.{c}::VARCHAR, ' ')) IS DISTINCT FROM lower(rtrim(t.{c}::VARCHAR, ' ')) END)")

_NULL_ARR = ", ".join(f"CASE WHEN (s.{c} IS NULL) <> (t.{c} IS NULL) THEN '{c}' END" for c in _COLS)
_UNEQUAL = " OR ".join(f"coalesce(s.{c} <> t.{c}, false)" for c in _COLS)
STRICT_MISSED_CHANGES_SQL = NEWEST_SNAPSHOT + f"""
, x AS (SELECT s.product_id, list_filter([{_NULL_ARR}], lambda v: v IS NOT NULL) AS null_changed_columns, ({_UNEQUAL}) AS unequal
        FROM acc s JOIN product_catalog t USING (product_id))
SELECT product_id, null_changed_columns FROM x WHERE len(null_changed_columns) > 0 AND NOT unequal
"""

COLUMN_CHANGE_COUNTS_SQL = NEWEST_SNAPSHOT + " UNION ALL ".join(
    [""]
    + [
        f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE s.{c} IS DISTINCT FROM t.{c}) AS BIGINT) AS products "
        f"FROM acc s JOIN product_catalog t USING (product_id)"
        for c in _COLS
    ]
)[len(" UNION ALL "):]

GUARD_SAVINGS_BY_PARTITION_SQL = NEWEST_SNAPSHOT + f"""
SELECT t.category, count(*) AS matched, count(*) FILTER (WHERE {_DIFF}) AS changed,
       count(*) - count(*) FILTER (WHERE {_DIFF}) AS skipped
FROM acc s JOIN product_catalog t USING (product_id) GROUP BY t.category
"""

MATCH_ROWS_SQL = NEWEST_SNAPSHOT + """
SELECT s.product_id, t.name AS stored_name, s.name AS feed_name, t.unit_price AS stored_unit_price,
       s.unit_price AS feed_unit_price, t.category AS stored_category, s.category AS feed_category
FROM acc s JOIN product_catalog t USING (product_id)
"""

NEW_ROWS_SQL = NEWEST_SNAPSHOT + """
SELECT product_id, supplier_code, sku, name, description, category, unit_price, size, color
FROM acc WHERE product_id NOT IN (SELECT product_id FROM product_catalog)
"""

REMOVED_ROWS_SQL = NEWEST_SNAPSHOT + """
SELECT * FROM product_catalog
WHERE product_id NOT IN (SELECT product_id FROM lines WHERE product_id IS NOT NULL)
"""

CATALOG_UPDATE_FROM_SQL = NEWEST_SNAPSHOT + """
SELECT t.product_id, t.name AS old_name, s.name AS new_name, t.unit_price AS old_unit_price, s.unit_price AS new_unit_price
FROM acc s JOIN product_catalog t USING (product_id)
WHERE coalesce(s.name <> t.name, false) OR coalesce(s.unit_price <> t.unit_price, false)
"""

UPDATE_IF_CHANGED_SQL = NEWEST_SNAPSHOT + f"""
SELECT t.product_id,
  CASE WHEN u THEN s.supplier_code ELSE t.supplier_code END AS supplier_code,
  CASE WHEN u THEN s.sku ELSE t.sku END AS sku,
  CASE WHEN u THEN s.name ELSE t.name END AS name,
  CASE WHEN u THEN s.description ELSE t.description END AS description,
  CASE WHEN u THEN s.category ELSE t.category END AS category,
  CASE WHEN u THEN s.unit_price ELSE t.unit_price END AS unit_price,
  CASE WHEN u THEN s.size ELSE t.size END AS size,
  CASE WHEN u THEN s.color ELSE t.color END AS color,
  CASE WHEN u THEN {_BAND.format(p="s.unit_price")} ELSE t.price_band END AS price_band,
  t.created, t.modified, u AS updated
FROM (SELECT t.*, (s.product_id IS NOT NULL AND {_DIFF}) AS u FROM product_catalog t LEFT JOIN acc s USING (product_id)) t
LEFT JOIN acc s USING (product_id)
"""

MERGE_UPSERT_SQL = NEWEST_SNAPSHOT + f"""
SELECT s.product_id, 'insert' AS action, s.supplier_code, s.sku, s.name, s.description, s.category, s.unit_price, s.size,
       s.color, {_BAND.format(p="s.unit_price")} AS price_band, (SELECT snapshot_ts FROM f) AS created,
       CAST(NULL AS TIMESTAMP) AS modified
FROM acc s WHERE s.product_id NOT IN (SELECT product_id FROM product_catalog)
UNION ALL
SELECT s.product_id, 'update', s.supplier_code, s.sku, s.name, s.description, s.category, s.unit_price, s.size, s.color,
       {_BAND.format(p="s.unit_price")}, t.created, t.modified
FROM acc s JOIN product_catalog t USING (product_id) WHERE {_DIFF}
UNION ALL
SELECT t.product_id, 'noop', t.supplier_code, t.sku, t.name, t.description, t.category, t.unit_price, t.size, t.color,
       t.price_band, t.created, t.modified
FROM product_catalog t LEFT JOIN acc s USING (product_id) WHERE s.product_id IS NULL OR NOT {_DIFF}
"""

INSERT_NEW_PRODUCTS_SQL = NEWEST_SNAPSHOT + f"""
SELECT * FROM product_catalog
UNION ALL
SELECT s.product_id, s.supplier_code, s.sku, s.name, s.description, s.category, s.unit_price, s.size, s.color,
       {_BAND.format(p="s.unit_price")}, (SELECT snapshot_ts FROM f), CAST(NULL AS TIMESTAMP)
FROM acc s WHERE s.product_id NOT IN (SELECT product_id FROM product_catalog)
"""

PRICE_BAND_RECOMPUTE_SQL = f"""
SELECT product_id, unit_price, price_band AS stored_band, {_BAND.format(p="unit_price")} AS expected_band
FROM product_catalog WHERE price_band IS DISTINCT FROM ({_BAND.format(p="unit_price")})
"""

CATALOG_CONSTRAINT_CHECK_SQL = """
SELECT 'duplicate_key' AS check_name, CAST(count(*) AS BIGINT) AS violations
  FROM (SELECT product_id FROM product_catalog GROUP BY product_id HAVING count(*) > 1)
UNION ALL SELECT 'null_key', count(*) FROM product_catalog WHERE product_id IS NULL
UNION ALL SELECT 'null_created', count(*) FROM product_catalog WHERE created IS NULL
"""

CATALOG_CHANGED_PARTITIONS_SQL = NEWEST_SNAPSHOT + f"""
, after AS (
  SELECT t.product_id, t.category FROM product_catalog t
   WHERE t.product_id IN (SELECT product_id FROM conf)
      OR t.product_id IN (SELECT product_id FROM acc)
  UNION ALL SELECT s.product_id, s.category FROM acc s
   WHERE s.product_id NOT IN (SELECT product_id FROM product_catalog) ),
after2 AS (
  SELECT a.product_id, CASE WHEN s.product_id IS NOT NULL THEN s.category ELSE a.category END AS category
  FROM after a LEFT JOIN acc s USING (product_id)),
touched AS (
  SELECT t.category FROM acc s JOIN product_catalog t USING (product_id) WHERE {_DIFF}
  UNION ALL SELECT s.category FROM acc s JOIN product_catalog t USING (product_id) WHERE {_DIFF}
  UNION ALL SELECT category FROM acc WHERE product_id NOT IN (SELECT product_id FROM product_catalog)
  UNION ALL SELECT category FROM product_catalog
    WHERE product_id NOT IN (SELECT product_id FROM acc) AND product_id NOT IN (SELECT product_id FROM conf)),
cats AS (SELECT category FROM product_catalog UNION SELECT category FROM after2),
b AS (SELECT category, count(*) n FROM product_catalog GROUP BY category),
a AS (SELECT category, count(*) n FROM after2 GROUP BY category)
SELECT c.category,
  CASE WHEN coalesce(b.n, 0) > 0 AND coalesce(a.n, 0) = 0 THEN 'emptied'
       WHEN c.category IN (SELECT category FROM touched) OR (c.category IS NULL AND EXISTS (SELECT 1 FROM touched WHERE category IS NULL))
            THEN 'rewritten' ELSE 'kept' END AS status,
  CAST(coalesce(b.n, 0) AS BIGINT) AS rows_before, CAST(coalesce(a.n, 0) AS BIGINT) AS rows_after
FROM cats c LEFT JOIN b ON c.category IS NOT DISTINCT FROM b.category LEFT JOIN a ON c.category IS NOT DISTINCT FROM a.category
"""

# Accepted rows and conflicts of every file, with the file's position.
ALL_FILES = """
WITH files AS (SELECT feed_file, max(snapshot_ts) AS snapshot_ts, row_number() OVER (ORDER BY max(snapshot_ts), feed_file) AS file_seq
               FROM catalog_feed GROUP BY feed_file),
d AS (SELECT DISTINCT feed_file, product_id, supplier_code, sku, name, description, category, unit_price, size, color
      FROM catalog_feed WHERE product_id IS NOT NULL),
k AS (SELECT feed_file, product_id, count(*) AS versions FROM d GROUP BY ALL),
acc AS (SELECT d.*, files.snapshot_ts, files.file_seq FROM d JOIN k USING (feed_file, product_id) JOIN files USING (feed_file)
        WHERE k.versions = 1),
conf AS (SELECT k.feed_file, k.product_id, files.file_seq FROM k JOIN files USING (feed_file) WHERE versions > 1)
"""

READ_FEED_SQL = ALL_FILES + """
SELECT feed_file, snapshot_ts, product_id, supplier_code, sku, name, description, category, unit_price, size, color
FROM acc WHERE file_seq = 1
"""

FEED_QUARANTINE_SQL = ALL_FILES + """
SELECT feed_file, line_no, NULL::BIGINT AS product_id, 'null_key' AS reason FROM catalog_feed WHERE product_id IS NULL
UNION ALL
SELECT c.feed_file, c.line_no, c.product_id, 'conflict' FROM catalog_feed c JOIN conf USING (feed_file, product_id)
"""

FEED_KEY_CHECK_SQL = ALL_FILES + """
, per AS (SELECT feed_file, max(snapshot_ts) AS snapshot_ts, max(received_at) AS received_at, count(*) AS lines,
                 count(*) FILTER (WHERE product_id IS NULL) AS null_key_lines FROM catalog_feed GROUP BY feed_file),
dist AS (SELECT feed_file, count(*) AS n FROM d GROUP BY feed_file),
kk AS (SELECT feed_file, count(*) FILTER (WHERE versions > 1) AS conflicted_keys,
              count(*) FILTER (WHERE versions = 1) AS accepted_keys FROM k GROUP BY feed_file)
SELECT p.feed_file, p.snapshot_ts, p.received_at, p.lines, p.null_key_lines,
       p.lines - p.null_key_lines - coalesce(dist.n, 0) AS repeated_lines,
       coalesce(kk.conflicted_keys, 0) AS conflicted_keys, coalesce(kk.accepted_keys, 0) AS accepted_keys,
       EXISTS (SELECT 1 FROM per o WHERE o.snapshot_ts > p.snapshot_ts AND o.received_at < p.received_at) AS late
FROM per p LEFT JOIN dist USING (feed_file) LEFT JOIN kk USING (feed_file)
"""

CATALOG_LATEST_ACCEPTED_SQL = ALL_FILES + """
SELECT product_id, feed_file, snapshot_ts, supplier_code, sku, name, description, category, unit_price, size, color
FROM acc QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY snapshot_ts DESC) = 1
"""

_PAIR_DIFF = " OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in _COLS)

SNAPSHOT_PAIR_DIFF_SQL = ALL_FILES + f"""
, n AS (SELECT max(file_seq) AS n FROM files),
keys AS (SELECT product_id, file_seq FROM acc WHERE file_seq >= 2
         UNION SELECT product_id, file_seq + 1 FROM acc WHERE file_seq + 1 <= (SELECT n FROM n)),
x AS (
  SELECT k.product_id, k.file_seq,
    CASE WHEN b.product_id IS NULL THEN 'insert' WHEN a.product_id IS NULL THEN 'delete'
         WHEN {_PAIR_DIFF} THEN 'update' END AS action
  FROM keys k
  LEFT JOIN acc a ON a.product_id = k.product_id AND a.file_seq = k.file_seq
  LEFT JOIN acc b ON b.product_id = k.product_id AND b.file_seq = k.file_seq - 1
  WHERE NOT EXISTS (SELECT 1 FROM conf c WHERE c.product_id = k.product_id AND c.file_seq IN (k.file_seq, k.file_seq - 1)))
SELECT files.feed_file, x.product_id, x.action FROM x JOIN files USING (file_seq) WHERE x.action IS NOT NULL
"""

SUPPLIER_CHANGE_RATE_SQL = ALL_FILES + f"""
SELECT files.feed_file, a.supplier_code, count(*) AS present, count(*) FILTER (WHERE {_PAIR_DIFF}) AS changed,
       (count(*) FILTER (WHERE {_PAIR_DIFF}))::DOUBLE / count(*) AS rate
FROM acc a JOIN acc b ON a.product_id = b.product_id AND b.file_seq = a.file_seq - 1
JOIN files ON files.file_seq = a.file_seq
GROUP BY files.feed_file, a.supplier_code
"""

CATALOG_CSV_EXPORT_SQL = "SELECT * FROM product_catalog"

# With 128-bit fingerprints a miss is practically impossible, so the reported
# products equal the exactly changed ones.
FINGERPRINT_DIFF_SQL = "SELECT product_id FROM (" + CHANGED_ROWS_SQL + ")"
