"""Reference SQL (DuckDB dialect) for the stock and account jobs, used by the
tests to check the Spark plans on the same tables."""

from tidesync.plans.catalog_sql import NEWEST_SNAPSHOT

# Fresh rollup over distinct moves.
_FRESH = """
WITH m AS (SELECT DISTINCT * FROM stock_moves),
fresh AS (SELECT warehouse_code, product_id, CAST(sum(qty) AS BIGINT) AS on_hand, count(*) AS move_count,
                 max(moved_at) AS last_moved_at FROM m GROUP BY warehouse_code, product_id)
"""

_CHANGED = """
SELECT f.warehouse_code, f.product_id, 'insert' AS action, f.on_hand, f.move_count, f.last_moved_at FROM fresh f
WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.warehouse_code IS NOT DISTINCT FROM f.warehouse_code AND s.product_id = f.product_id)
UNION ALL
SELECT f.warehouse_code, f.product_id, 'update', f.on_hand, f.move_count, f.last_moved_at
FROM fresh f JOIN stored s ON s.warehouse_code IS NOT DISTINCT FROM f.warehouse_code AND s.product_id = f.product_id
WHERE f.on_hand IS DISTINCT FROM s.on_hand OR f.move_count IS DISTINCT FROM s.move_count OR f.last_moved_at IS DISTINCT FROM s.last_moved_at
"""

_DELETED = """
UNION ALL
SELECT s.warehouse_code, s.product_id, 'delete', s.on_hand, s.move_count, s.last_moved_at FROM stored s
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE s.warehouse_code IS NOT DISTINCT FROM f.warehouse_code AND s.product_id = f.product_id)
"""

STOCK_ROLLUP_REFRESH_SQL = _FRESH + ", stored AS (SELECT * FROM stock_rollup)" + _CHANGED + _DELETED

STOCK_ROLLUP_INCREMENTAL_SQL = """
WITH touched AS (SELECT DISTINCT warehouse_code, product_id FROM stock_moves WHERE loaded_at >= TIMESTAMP '2026-11-25 00:00:00'),
m AS (SELECT DISTINCT * FROM stock_moves x WHERE EXISTS (SELECT 1 FROM touched t
        WHERE t.warehouse_code IS NOT DISTINCT FROM x.warehouse_code AND t.product_id = x.product_id)),
fresh AS (SELECT warehouse_code, product_id, CAST(sum(qty) AS BIGINT) AS on_hand, count(*) AS move_count,
                 max(moved_at) AS last_moved_at FROM m GROUP BY warehouse_code, product_id),
stored AS (SELECT * FROM stock_rollup)
""" + _CHANGED

STOCK_LATE_MOVES_SQL = """
SELECT DISTINCT move_id, warehouse_code, product_id, qty, moved_at, loaded_at FROM stock_moves
WHERE moved_at < TIMESTAMP '2026-11-25 00:00:00' AND loaded_at >= TIMESTAMP '2026-11-25 00:00:00'
"""

STOCK_MOVE_DUPLICATES_SQL = """
SELECT move_id, CAST(sum(n) AS BIGINT) AS copies, count(*) AS versions
FROM (SELECT move_id, moved_at, loaded_at, warehouse_code, product_id, qty, reason, unit_cost, count(*) AS n
      FROM stock_moves GROUP BY ALL)
GROUP BY move_id HAVING sum(n) > 1
"""

DELETE_STALE_ROLLUP_GROUPS_SQL = """
SELECT * FROM stock_rollup WHERE product_id IN (SELECT product_id FROM product_catalog)
"""

WAREHOUSE_MERGE_SQL = """
WITH RECURSIVE chain(warehouse_code, final_code, depth) AS (
  SELECT warehouse_code, coalesce(closed_into, warehouse_code), 0 FROM warehouses
  UNION ALL
  SELECT c.warehouse_code, coalesce(w.closed_into, w.warehouse_code), c.depth + 1
  FROM chain c JOIN warehouses w ON w.warehouse_code = c.final_code
  WHERE w.closed_into IS NOT NULL AND c.depth < 100),
final AS (SELECT warehouse_code, arg_max(final_code, depth) AS final_code FROM chain GROUP BY warehouse_code),
moved AS (SELECT coalesce(f.final_code, r.warehouse_code) AS warehouse_code, r.product_id, r.on_hand, r.move_count, r.last_moved_at
          FROM stock_rollup r LEFT JOIN final f ON f.warehouse_code = r.warehouse_code),
fresh AS (SELECT warehouse_code, product_id, CAST(sum(on_hand) AS BIGINT) AS on_hand, CAST(sum(move_count) AS BIGINT) AS move_count,
                 max(last_moved_at) AS last_moved_at FROM moved GROUP BY warehouse_code, product_id),
stored AS (SELECT * FROM stock_rollup)
""" + _CHANGED + _DELETED

ACCOUNT_CONSTRAINT_CHECK_SQL = """
SELECT 'duplicate_key' AS check_name, CAST(count(*) AS BIGINT) AS violations
  FROM (SELECT customer_id FROM customer_accounts GROUP BY customer_id HAVING count(*) > 1)
UNION ALL SELECT 'null_key', count(*) FROM customer_accounts WHERE customer_id IS NULL
UNION ALL SELECT 'null_created', count(*) FROM customer_accounts WHERE created IS NULL
"""

ACCOUNT_STATE_UPPERCASE_SQL = """
SELECT customer_id, state_abbrev AS old_state, upper(state_abbrev) AS new_state FROM customer_accounts
WHERE state_abbrev IS DISTINCT FROM upper(state_abbrev)
"""

ACCOUNT_STATE_UPPER_TRIM_SQL = """
SELECT customer_id, state_abbrev AS old_state, upper(trim(state_abbrev, ' ')) AS new_state FROM customer_accounts
WHERE state_abbrev IS DISTINCT FROM upper(trim(state_abbrev, ' '))
"""

ACCOUNT_UPPERCASE_SUMMARY_SQL = """
SELECT 'update' AS action, count(*) FILTER (WHERE state_abbrev IS DISTINCT FROM upper(state_abbrev)) AS rows FROM customer_accounts
UNION ALL
SELECT 'noop', count(*) FILTER (WHERE state_abbrev IS NOT DISTINCT FROM upper(state_abbrev)) FROM customer_accounts
"""

ROLLUP_DRIFT_SQL = _FRESH + """
, j AS (
  SELECT coalesce(s.warehouse_code, f.warehouse_code) AS warehouse_code, s.product_id IS NOT NULL AS stored,
         f.product_id IS NOT NULL AS fresh_group,
         (f.on_hand IS DISTINCT FROM s.on_hand OR f.move_count IS DISTINCT FROM s.move_count
          OR f.last_moved_at IS DISTINCT FROM s.last_moved_at) AS differs
  FROM stock_rollup s FULL OUTER JOIN fresh f
    ON s.warehouse_code IS NOT DISTINCT FROM f.warehouse_code AND s.product_id = f.product_id)
SELECT warehouse_code, count(*) FILTER (WHERE stored) AS stored_groups,
       count(*) FILTER (WHERE fresh_group AND NOT stored) AS inserts,
       count(*) FILTER (WHERE stored AND fresh_group AND differs) AS updates,
       count(*) FILTER (WHERE stored AND NOT fresh_group) AS deletes,
       (count(*) FILTER (WHERE stored AND fresh_group AND differs) + count(*) FILTER (WHERE stored AND NOT fresh_group))::DOUBLE
         / greatest(count(*) FILTER (WHERE stored), 1) AS drift_share
FROM j GROUP BY warehouse_code
"""

STOCK_DAILY_BALANCE_RESTATE_SQL = """
WITH m AS (SELECT DISTINCT * FROM stock_moves),
days AS (SELECT DISTINCT warehouse_code, product_id, CAST(moved_at AS DATE) AS day FROM m),
b AS (
  SELECT d.warehouse_code, d.product_id, d.day, sum(m.qty) AS fresh,
         sum(m.qty) FILTER (WHERE m.loaded_at < TIMESTAMP '2026-11-25 00:00:00') AS known,
         count(*) FILTER (WHERE m.loaded_at < TIMESTAMP '2026-11-25 00:00:00' AND CAST(m.moved_at AS DATE) = d.day) AS was_known
  FROM days d JOIN m ON m.warehouse_code IS NOT DISTINCT FROM d.warehouse_code AND m.product_id = d.product_id
                    AND CAST(m.moved_at AS DATE) <= d.day
  GROUP BY ALL)
SELECT warehouse_code, product_id, day, CASE WHEN was_known = 0 THEN 'insert' ELSE 'update' END AS action,
       CASE WHEN was_known > 0 THEN CAST(known AS BIGINT) END AS old_balance, CAST(fresh AS BIGINT) AS new_balance
FROM b WHERE was_known = 0 OR known <> fresh
"""

STOCK_VALUE_VIEW_REFRESH_SQL = NEWEST_SNAPSHOT + """,
m AS (SELECT DISTINCT * FROM stock_moves),
synced AS (
  SELECT product_id, category, unit_price FROM acc
  UNION ALL SELECT product_id, category, unit_price FROM product_catalog WHERE product_id IN (SELECT product_id FROM conf)),
before AS (
  SELECT warehouse_code, category, sum(on_hand) AS units, sum(coalesce(on_hand * unit_price, 0)) AS stock_value
  FROM stock_rollup JOIN product_catalog USING (product_id) GROUP BY ALL),
after AS (
  SELECT warehouse_code, category, sum(qty) AS units, sum(coalesce(qty * unit_price, 0)) AS stock_value
  FROM m JOIN synced USING (product_id) GROUP BY ALL)
SELECT CASE WHEN a.units IS NULL THEN b.warehouse_code ELSE a.warehouse_code END,
       CASE WHEN a.units IS NULL THEN b.category ELSE a.category END,
       CASE WHEN b.units IS NULL THEN 'insert' WHEN a.units IS NULL THEN 'delete' ELSE 'update' END,
       CAST(coalesce(a.units, b.units) AS BIGINT), CAST(coalesce(a.stock_value, b.stock_value) AS DECIMAL(38, 2))
FROM before b FULL JOIN after a ON a.warehouse_code IS NOT DISTINCT FROM b.warehouse_code AND a.category IS NOT DISTINCT FROM b.category
WHERE a.units IS DISTINCT FROM b.units OR a.stock_value IS DISTINCT FROM b.stock_value
"""

STOCK_ROLLING_WEEK_REFRESH_SQL = """
WITH m AS (SELECT DISTINCT * FROM stock_moves),
v AS (
  SELECT t, warehouse_code, product_id, CAST(sum(greatest(qty, 0)) AS BIGINT) AS units_in, CAST(sum(greatest(-qty, 0)) AS BIGINT) AS units_out,
         CAST(max(abs(qty)) AS BIGINT) AS largest_move, max(moved_at) AS last_moved_at
  FROM m, (VALUES (TIMESTAMP '2026-11-25 00:00:00'), (TIMESTAMP '2026-11-26 00:00:00')) AS times(t)
  WHERE moved_at >= t - INTERVAL 7 DAYS AND moved_at < t AND loaded_at < t GROUP BY ALL),
o AS (SELECT * FROM v WHERE t = TIMESTAMP '2026-11-25 00:00:00'), n AS (SELECT * FROM v WHERE t = TIMESTAMP '2026-11-26 00:00:00')
SELECT CASE WHEN n.t IS NULL THEN o.warehouse_code ELSE n.warehouse_code END, coalesce(n.product_id, o.product_id),
       CASE WHEN o.t IS NULL THEN 'insert' WHEN n.t IS NULL THEN 'delete' ELSE 'update' END,
       coalesce(n.units_in, o.units_in), coalesce(n.units_out, o.units_out), coalesce(n.largest_move, o.largest_move), coalesce(n.last_moved_at, o.last_moved_at)
FROM o FULL JOIN n ON o.warehouse_code IS NOT DISTINCT FROM n.warehouse_code AND o.product_id = n.product_id
WHERE o.t IS NULL OR n.t IS NULL OR (o.units_in, o.units_out, o.largest_move, o.last_moved_at) IS DISTINCT FROM (n.units_in, n.units_out, n.largest_move, n.last_moved_at)
"""

STOCK_CORRECTIONS_MERGE_SQL = """
WITH n AS (
  SELECT warehouse_code, product_id, CAST(sum(qty) AS BIGINT) AS on_hand, count(*) AS move_count, max(moved_at) AS last_moved_at,
         CAST(sum(qty) FILTER (WHERE loaded_at < TIMESTAMP '2026-11-25 00:00:00') AS BIGINT) AS known
  FROM (SELECT DISTINCT * FROM stock_moves) GROUP BY ALL),
b AS (
  SELECT CASE WHEN n.move_count IS NULL THEN r.warehouse_code ELSE n.warehouse_code END AS warehouse_code, coalesce(n.product_id, r.product_id) AS product_id,
         r.move_count IS NULL AS added, n.move_count IS NULL AS gone, coalesce(r.on_hand - n.known, 0) AS correction,
         n.on_hand + coalesce(r.on_hand - n.known, 0) AS on_hand, n.move_count, n.last_moved_at,
         r.on_hand AS old_on_hand, r.move_count AS old_count, r.last_moved_at AS old_last
  FROM stock_rollup r FULL JOIN n ON r.warehouse_code IS NOT DISTINCT FROM n.warehouse_code AND r.product_id = n.product_id),
a AS (
  SELECT *, CASE WHEN added THEN 'insert' WHEN gone THEN 'delete'
                 WHEN on_hand <> old_on_hand OR move_count <> old_count OR last_moved_at <> old_last THEN 'update' ELSE 'keep' END AS action FROM b)
SELECT warehouse_code, product_id, action, coalesce(on_hand, old_on_hand), correction, coalesce(move_count, old_count), coalesce(last_moved_at, old_last)
FROM a WHERE action <> 'keep' OR correction <> 0
"""
