"""Reference SQL (DuckDB dialect) for the sync of all tables, used by the tests."""

from tidesync.plans.catalog_sql import CATALOG_FEED_SYNC_SQL
from tidesync.plans.stock_sql import ACCOUNT_STATE_UPPERCASE_SQL, STOCK_ROLLUP_REFRESH_SQL

DATABASE_SYNC_SQL = f"""
WITH changes AS (
  SELECT 'product_catalog' AS table_name, action FROM ({CATALOG_FEED_SYNC_SQL})
  UNION ALL SELECT 'customer_accounts', 'update' FROM ({ACCOUNT_STATE_UPPERCASE_SQL})
  UNION ALL SELECT 'stock_rollup', action FROM ({STOCK_ROLLUP_REFRESH_SQL})),
sizes AS (
  SELECT 'product_catalog' AS table_name, count(*) AS n FROM product_catalog
  UNION ALL SELECT 'customer_accounts', count(*) FROM customer_accounts
  UNION ALL SELECT 'stock_rollup', count(*) FROM stock_rollup),
counts AS (
  SELECT s.table_name, s.n, count(*) FILTER (WHERE action = 'insert') AS i, count(*) FILTER (WHERE action = 'update') AS u,
         count(*) FILTER (WHERE action = 'delete') AS d
  FROM sizes s LEFT JOIN changes c USING (table_name) GROUP BY ALL)
SELECT table_name, n AS rows_before, i AS inserts, u AS updates, d AS deletes, n - u - d AS unchanged, n + i - d AS rows_after FROM counts
"""
