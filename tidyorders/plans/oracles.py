"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each statement reads the input tables as views named after them
(``export_rows``, ``export_files``, ``customer_master``, ``product_master``,
``orders``, ``customer``, ``nation``, ``region``, ``part``) and returns the
same columns as the job of the same name. The statements are written from the
job descriptions, independently of the Spark code, and the tests compare the
two on small inputs. Surrogate ids use ``row_number()`` over the whole table,
which is fine for a single-process reference but is exactly what the Spark
jobs avoid.
"""

from __future__ import annotations

# Outer ASCII white space, as an RE2 character class.
_WS = r"[ \t\n\r\f\v]"

STAGED_CTE = rf"""
stripped AS (
  SELECT *, regexp_replace(order_date, '^{_WS}+|{_WS}+$', '', 'g') AS _d FROM export_rows
),
staged AS (
  SELECT
    row_seq,
    file_id,
    CASE WHEN regexp_matches(trim(order_id, ' '), '^[+-]?[0-9]+$')
         THEN try_cast(trim(order_id, ' ') AS BIGINT) END AS order_id,
    trim(customer_name, ' ') AS raw_name,
    CASE WHEN lower(trim(email, ' ')) NOT IN ('', 'n/a') THEN lower(trim(email, ' ')) END AS clean_email,
    nullif(regexp_extract(regexp_replace(phone, '[^0-9]', '', 'g'), '^1?([0-9]{{10}})$', 1), '') AS clean_phone,
    trim(city, ' ') AS clean_city,
    upper(trim(state, ' ')) AS clean_state,
    replace(trim(product_name, ' '), '  ', ' ') AS raw_product_name,
    lower(replace(trim(product_name, ' '), '  ', ' ')) AS product_key,
    upper(substr(trim(category, ' '), 1, 1)) || lower(substr(trim(category, ' '), 2)) AS clean_category,
    CASE WHEN regexp_matches(trim(unit_price, ' '), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
         THEN try_cast(try_cast(regexp_replace(trim(unit_price, ' '), '(\.[0-9]{3})[0-9]+$', '\1') AS DECIMAL(38,3)) AS DECIMAL(18,2)) END AS clean_unit_price,
    CASE WHEN quantity IS NULL OR trim(quantity, ' ') = '' THEN CAST(1 AS BIGINT)
         WHEN regexp_matches(trim(quantity, ' '), '^[+-]?[0-9]+$')
         THEN try_cast(trim(quantity, ' ') AS BIGINT) END AS clean_quantity,
    coalesce(
      CASE WHEN regexp_matches(_d, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}$')
                AND CAST(regexp_extract(_d, '^([0-9]{{4}})', 1) AS INT) > 0
           THEN try_cast(printf('%04d-%02d-%02d',
                  CAST(regexp_extract(_d, '^([0-9]+)-([0-9]+)-([0-9]+)$', 1) AS INT),
                  CAST(regexp_extract(_d, '^([0-9]+)-([0-9]+)-([0-9]+)$', 2) AS INT),
                  CAST(regexp_extract(_d, '^([0-9]+)-([0-9]+)-([0-9]+)$', 3) AS INT)) AS DATE) END,
      CASE WHEN regexp_matches(_d, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$')
                AND CAST(regexp_extract(_d, '([0-9]{{4}})$', 1) AS INT) > 0
           THEN try_cast(printf('%04d-%02d-%02d',
                  CAST(regexp_extract(_d, '^([0-9]+)/([0-9]+)/([0-9]+)$', 3) AS INT),
                  CAST(regexp_extract(_d, '^([0-9]+)/([0-9]+)/([0-9]+)$', 1) AS INT),
                  CAST(regexp_extract(_d, '^([0-9]+)/([0-9]+)/([0-9]+)$', 2) AS INT)) AS DATE) END,
      CASE WHEN regexp_matches(_d, '^[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}$')
                AND CAST(regexp_extract(_d, '([0-9]{{4}})$', 1) AS INT) > 0
           THEN try_cast(printf('%04d-%02d-%02d',
                  CAST(regexp_extract(_d, '^([0-9]+)-([0-9]+)-([0-9]+)$', 3) AS INT),
                  CAST(regexp_extract(_d, '^([0-9]+)-([0-9]+)-([0-9]+)$', 2) AS INT),
                  CAST(regexp_extract(_d, '^([0-9]+)-([0-9]+)-([0-9]+)$', 1) AS INT)) AS DATE) END,
      CASE WHEN regexp_matches(_d, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{2}}$')
           THEN try_cast(printf('%04d-%02d-%02d',
                  CAST(regexp_extract(_d, '^([0-9]+)/([0-9]+)/([0-9]+)$', 3) AS INT)
                    + CASE WHEN CAST(regexp_extract(_d, '^([0-9]+)/([0-9]+)/([0-9]+)$', 3) AS INT) >= 69
                           THEN 1900 ELSE 2000 END,
                  CAST(regexp_extract(_d, '^([0-9]+)/([0-9]+)/([0-9]+)$', 1) AS INT),
                  CAST(regexp_extract(_d, '^([0-9]+)/([0-9]+)/([0-9]+)$', 2) AS INT)) AS DATE) END
    ) AS clean_order_date,
    CASE lower(trim(status, ' '))
      WHEN 'pending' THEN 'Pending' WHEN 'shipped' THEN 'Shipped'
      WHEN 'delivered' THEN 'Delivered' WHEN 'cancelled' THEN 'Cancelled'
      ELSE 'Pending' END AS clean_status
  FROM stripped
)"""

PASSES_CTE = STAGED_CTE + r""",
p1 AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY coalesce(clean_email, raw_name), product_key, clean_order_date, clean_quantity
      ORDER BY row_seq) AS _rn
    FROM staged) WHERE _rn = 1
),
p2 AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY order_id
      ORDER BY clean_email IS NULL, clean_phone IS NULL, row_seq DESC) AS _rn
    FROM p1) WHERE _rn = 1
),
ident AS (
  SELECT *, coalesce(clean_email, clean_phone, lower(raw_name)) AS identity_key FROM p2
)"""

TABLES_CTE = PASSES_CTE + r""",
cust_win AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY identity_key ORDER BY order_id DESC NULLS LAST, row_seq DESC) AS _rn
    FROM ident WHERE identity_key IS NOT NULL) WHERE _rn = 1
),
customers AS (
  SELECT CAST(row_number() OVER (ORDER BY row_seq) AS BIGINT) AS customer_id,
         upper(substr(raw_name, 1, 1)) || lower(substr(raw_name, 2)) AS full_name,
         clean_email AS email, clean_phone AS phone, clean_city AS city, clean_state AS state,
         identity_key
  FROM cust_win
),
variants AS (
  SELECT product_key, raw_product_name, clean_category, clean_unit_price, count(*) AS _n
  FROM p2 WHERE product_key IS NOT NULL
  GROUP BY product_key, raw_product_name, clean_category, clean_unit_price
),
best AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY product_key
      ORDER BY _n DESC, raw_product_name ASC NULLS LAST, clean_category ASC NULLS LAST,
               clean_unit_price ASC NULLS LAST) AS _rn
    FROM variants) WHERE _rn = 1
),
products AS (
  SELECT CAST(row_number() OVER (ORDER BY product_key) AS BIGINT) AS product_id,
         raw_product_name AS product_name, clean_category AS category,
         clean_unit_price AS unit_price, product_key
  FROM best
),
orders_t AS (
  SELECT i.order_id, c.customer_id, coalesce(i.clean_order_date, DATE '1900-01-01') AS order_date,
         i.clean_status AS status
  FROM ident i JOIN customers c ON c.identity_key = i.identity_key
),
items AS (
  SELECT CAST(row_number() OVER (ORDER BY s.row_seq) AS BIGINT) AS order_item_id, s.order_id,
         p.product_id, s.clean_quantity AS quantity, s.clean_unit_price AS unit_price
  FROM p2 s JOIN products p ON p.product_key = s.product_key
),
lines AS (
  SELECT *, CAST(CAST(quantity AS DECIMAL(20,0)) * unit_price AS DECIMAL(38,2)) AS _v FROM items
)"""


def _with(cte: str, body: str) -> str:
    return "WITH " + cte.strip() + "\n" + body.strip()


_REV = "CAST(coalesce(sum(_v), 0) AS DECIMAL(38,2))"

ORACLE_SQL: dict[str, str] = {
    "clean_staging": _with(STAGED_CTE, "SELECT * FROM staged"),
    "standardize_dates": _with(STAGED_CTE, """
        SELECT s.row_seq, e.order_date, s.clean_order_date
        FROM staged s JOIN export_rows e USING (row_seq)"""),
    "standardize_phones": _with(STAGED_CTE, """
        SELECT s.row_seq, e.phone, s.clean_phone FROM staged s JOIN export_rows e USING (row_seq)"""),
    "standardize_emails": _with(STAGED_CTE, """
        SELECT s.row_seq, e.email, s.clean_email FROM staged s JOIN export_rows e USING (row_seq)"""),
    "map_status_vocabulary": _with(STAGED_CTE, """
        SELECT s.row_seq, e.status, s.clean_status FROM staged s JOIN export_rows e USING (row_seq)"""),
    "sql_normalize_functions": _with(STAGED_CTE, """
        SELECT row_seq, clean_phone AS phone_norm, clean_order_date AS date_norm FROM staged"""),
    "dedup_business_key": _with(PASSES_CTE, """
        SELECT row_seq, order_id, raw_name, clean_email, clean_phone, product_key, clean_order_date,
               clean_quantity, clean_status FROM p1"""),
    "dedup_order_id": _with(PASSES_CTE, """
        SELECT row_seq, order_id, clean_email, clean_phone, clean_status, clean_quantity FROM p2"""),
    "stage_identity_keys": _with(PASSES_CTE, """
        SELECT row_seq, order_id, clean_email, clean_phone, raw_name, identity_key FROM ident"""),
    "dedup_order_line_key": _with(PASSES_CTE, """
        SELECT order_id, product_key, row_seq, clean_email, clean_phone, clean_quantity FROM (
          SELECT *, row_number() OVER (
            PARTITION BY order_id, product_key
            ORDER BY clean_email IS NULL, clean_phone IS NULL, row_seq DESC) AS _rn
          FROM p1) WHERE _rn = 1"""),
    "build_customers": _with(TABLES_CTE, "SELECT * FROM customers"),
    "build_products": _with(TABLES_CTE, "SELECT * FROM products"),
    "build_orders": _with(TABLES_CTE, "SELECT * FROM orders_t"),
    "build_order_items": _with(TABLES_CTE, "SELECT * FROM items"),
    "revenue_by_category": _with(TABLES_CTE, f"""
        SELECT p.category, {_REV} AS revenue, count(*) AS line_items
        FROM lines l JOIN products p USING (product_id)
        GROUP BY p.category ORDER BY revenue DESC, category"""),
    "revenue_by_category_from_export": _with(TABLES_CTE, f"""
        SELECT p.category, {_REV} AS revenue, count(*) AS line_items
        FROM lines l JOIN products p USING (product_id)
        GROUP BY p.category ORDER BY revenue DESC, category"""),
    "revenue_total": _with(TABLES_CTE, f"SELECT {_REV} AS revenue, count(*) AS line_items FROM lines"),
    "revenue_by_month": _with(TABLES_CTE, f"""
        SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month, {_REV} AS revenue,
               count(DISTINCT l.order_id) AS orders, CAST(coalesce(sum(l.quantity), 0) AS BIGINT) AS units
        FROM lines l JOIN orders_t o USING (order_id) GROUP BY 1"""),
    "revenue_by_state": _with(TABLES_CTE, f"""
        SELECT c.state, {_REV} AS revenue, count(DISTINCT l.order_id) AS orders,
               count(DISTINCT c.customer_id) AS customers
        FROM lines l JOIN orders_t o USING (order_id) JOIN customers c USING (customer_id)
        GROUP BY c.state"""),
    "customer_order_summary": _with(TABLES_CTE, f"""
        SELECT c.customer_id, c.identity_key,
               CAST(coalesce(oo.n, 0) AS BIGINT) AS orders, oo.first_order_date, oo.last_order_date,
               CAST(coalesce(rr.revenue, 0) AS DECIMAL(38,2)) AS revenue
        FROM customers c
        LEFT JOIN (SELECT customer_id, count(*) AS n,
                          min(CASE WHEN order_date <> DATE '1900-01-01' THEN order_date END) AS first_order_date,
                          max(CASE WHEN order_date <> DATE '1900-01-01' THEN order_date END) AS last_order_date
                   FROM orders_t GROUP BY customer_id) oo USING (customer_id)
        LEFT JOIN (SELECT o.customer_id, {_REV} AS revenue
                   FROM lines l JOIN orders_t o USING (order_id) GROUP BY o.customer_id) rr USING (customer_id)"""),
    "top_customers_by_revenue": _with(TABLES_CTE, f"""
        SELECT CAST(row_number() OVER (ORDER BY revenue DESC, customer_id) AS BIGINT) AS rank,
               customer_id, full_name, revenue
        FROM (SELECT c.customer_id, c.full_name, CAST(coalesce(rr.revenue, 0) AS DECIMAL(38,2)) AS revenue
              FROM customers c
              LEFT JOIN (SELECT o.customer_id, {_REV} AS revenue
                         FROM lines l JOIN orders_t o USING (order_id) GROUP BY o.customer_id) rr
              USING (customer_id))
        ORDER BY revenue DESC, customer_id LIMIT 10"""),
    "product_sales_summary": _with(TABLES_CTE, f"""
        SELECT p.product_id, p.product_key, CAST(coalesce(x.lines, 0) AS BIGINT) AS lines,
               CAST(coalesce(x.units, 0) AS BIGINT) AS units,
               CAST(coalesce(x.revenue, 0) AS DECIMAL(38,2)) AS revenue,
               CAST(coalesce(x.customers, 0) AS BIGINT) AS customers
        FROM products p LEFT JOIN (
          SELECT l.product_id, count(*) AS lines, sum(l.quantity) AS units, {_REV} AS revenue,
                 count(DISTINCT o.customer_id) AS customers
          FROM lines l LEFT JOIN orders_t o USING (order_id) GROUP BY l.product_id) x USING (product_id)"""),
    "product_price_history": _with(TABLES_CTE, """
        SELECT p.product_key, l.unit_price, count(*) AS lines,
               min(CASE WHEN o.order_date <> DATE '1900-01-01' THEN o.order_date END) AS first_order_date,
               max(CASE WHEN o.order_date <> DATE '1900-01-01' THEN o.order_date END) AS last_order_date
        FROM items l JOIN orders_t o USING (order_id) JOIN products p USING (product_id)
        WHERE l.unit_price IS NOT NULL GROUP BY p.product_key, l.unit_price"""),
    "orders_by_status_month": _with(TABLES_CTE, """
        SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, status, count(*) AS orders
        FROM orders_t GROUP BY 1, 2"""),
    "order_details": _with(TABLES_CTE, """
        SELECT l.order_id, c.full_name, c.email, o.order_date, p.product_name, l.quantity, l.unit_price
        FROM items l JOIN orders_t o USING (order_id) JOIN customers c USING (customer_id)
        JOIN products p USING (product_id)
        ORDER BY l.order_id LIMIT 5"""),
    "orders_per_customer_histogram": _with(TABLES_CTE, """
        SELECT n AS orders, count(*) AS customers
        FROM (SELECT customer_id, count(*) AS n FROM orders_t WHERE customer_id IS NOT NULL GROUP BY 1)
        GROUP BY 1"""),
    "clean_flat_export": _with(TABLES_CTE, """
        SELECT l.order_item_id, l.order_id, o.order_date, o.status, c.customer_id, c.full_name, c.email,
               c.phone, c.city, c.state, p.product_id, p.product_name, p.category, l.quantity,
               l.unit_price, l._v AS line_value
        FROM lines l JOIN orders_t o USING (order_id) JOIN customers c USING (customer_id)
        JOIN products p USING (product_id)"""),
    "distinct_statuses": _with(TABLES_CTE, "SELECT status, count(*) AS orders FROM orders_t GROUP BY 1"),
    "count_sentinel_dates": _with(TABLES_CTE, """
        SELECT count(*) FILTER (WHERE order_date = DATE '1900-01-01') AS sentinel_orders, count(*) AS orders
        FROM orders_t"""),
    "identity_breakdown": _with(TABLES_CTE, """
        SELECT CASE WHEN email IS NOT NULL THEN 'email' WHEN phone IS NOT NULL THEN 'phone' ELSE 'name' END
                 AS identity_kind, count(*) AS customers
        FROM customers GROUP BY 1"""),
    "table_counts": _with(TABLES_CTE, """
        SELECT 'customers' AS table_name, count(*) AS row_count FROM customers
        UNION ALL SELECT 'products', count(*) FROM products
        UNION ALL SELECT 'orders', count(*) FROM orders_t
        UNION ALL SELECT 'order_items', count(*) FROM items"""),
    "cell_footprint": _with(TABLES_CTE, """
        SELECT raw_cells, table_cells, 100.0 * (raw_cells - table_cells) / raw_cells AS saved_pct
        FROM (SELECT (SELECT count(*) * 12 FROM export_rows) AS raw_cells,
                     (SELECT count(*) * 7 FROM customers) + (SELECT count(*) * 5 FROM products)
                     + (SELECT count(*) * 4 FROM orders_t) + (SELECT count(*) * 5 FROM items) AS table_cells)"""),
    "dedup_funnel": _with(PASSES_CTE + """,
c AS (SELECT (SELECT count(*) FROM export_rows) AS r, (SELECT count(*) FROM p1) AS a,
             (SELECT count(*) FROM p2) AS b)""", """
        SELECT 'raw' AS stage, CAST(1 AS BIGINT) AS step, r AS row_count, CAST(0 AS BIGINT) AS removed,
               CAST(0.0 AS DOUBLE) AS removed_pct FROM c
        UNION ALL SELECT 'after_pass_1', 2, a, r - a, 100.0 * (r - a) / r FROM c
        UNION ALL SELECT 'after_pass_2', 3, b, a - b, 100.0 * (a - b) / a FROM c
        UNION ALL SELECT 'total', 4, b, r - b, 100.0 * (r - b) / r FROM c"""),
    "count_exact_duplicates": """
        SELECT 'all_fields' AS column_set, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS surplus_copies,
               count(*) AS groups
        FROM (SELECT count(*) AS n FROM export_rows
              GROUP BY order_id, customer_name, email, phone, city, state, product_name, category,
                       unit_price, quantity, order_date, status HAVING count(*) > 1)
        UNION ALL
        SELECT 'all_but_order_id', CAST(coalesce(sum(n - 1), 0) AS BIGINT), count(*)
        FROM (SELECT count(*) AS n FROM export_rows
              GROUP BY customer_name, email, phone, city, state, product_name, category,
                       unit_price, quantity, order_date, status HAVING count(*) > 1)""",
    "phone_format_breakdown": _with(STAGED_CTE, """
        SELECT regexp_replace(e.phone, '[0-9]', 'd', 'g') AS pattern, count(*) AS rows,
               count(s.clean_phone) AS valid_rows
        FROM staged s JOIN export_rows e USING (row_seq) GROUP BY 1"""),
    "status_spelling_map": _with(STAGED_CTE, """
        SELECT e.status, any_value(s.clean_status) AS clean_status, count(*) AS rows
        FROM staged s JOIN export_rows e USING (row_seq) GROUP BY e.status"""),
    "file_reconciliation": _with(PASSES_CTE, """
        SELECT f.file_id, f.file_name, f.declared_rows, CAST(coalesce(r.n, 0) AS BIGINT) AS rows_received,
               CAST(coalesce(k.n, 0) AS BIGINT) AS rows_kept,
               CASE WHEN f.declared_rows IS NOT NULL THEN f.declared_rows <> coalesce(r.n, 0) END AS mismatch
        FROM export_files f
        LEFT JOIN (SELECT file_id, count(*) AS n FROM export_rows GROUP BY 1) r USING (file_id)
        LEFT JOIN (SELECT file_id, count(*) AS n FROM p2 GROUP BY 1) k USING (file_id)"""),
    "late_arrival_report": _with(STAGED_CTE, """
        SELECT CAST(date_trunc('month', f.received_at) AS DATE) AS received_month, count(*) AS rows,
               count(s.clean_order_date) AS dated_rows,
               count(*) FILTER (WHERE CAST(f.received_at AS DATE) - s.clean_order_date > 7) AS late_rows,
               CAST(max(CAST(f.received_at AS DATE) - s.clean_order_date) AS BIGINT) AS max_lag_days
        FROM staged s JOIN export_files f USING (file_id) GROUP BY 1"""),
    "price_deviation_from_master": _with(STAGED_CTE, """
        SELECT s.product_key, count(*) AS lines, count(s.clean_unit_price) AS priced_lines,
               count(*) FILTER (WHERE s.clean_unit_price IS NOT NULL AND s.clean_unit_price <> m.unit_price)
                 AS deviating_lines,
               min(s.clean_unit_price) AS min_price, max(s.clean_unit_price) AS max_price
        FROM staged s JOIN product_master m USING (product_key) GROUP BY 1"""),
    "product_spelling_map": _with(TABLES_CTE, """
        SELECT e.product_name, e.product_key, p.product_id, e.rows
        FROM (SELECT product_name, lower(replace(trim(product_name, ' '), '  ', ' ')) AS product_key,
                     count(*) AS rows
              FROM export_rows WHERE product_name IS NOT NULL GROUP BY product_name) e
        LEFT JOIN products p USING (product_key)"""),
    "shared_phone_identities": _with(TABLES_CTE, """
        SELECT phone, count(*) AS customers, list_sort(list(customer_id)) AS customer_ids
        FROM customers WHERE phone IS NOT NULL GROUP BY phone HAVING count(*) > 1"""),
}


_NOT_NULL_ROWS = """
  SELECT 'customers' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS violations FROM customers
  UNION ALL SELECT 'customers', 'full_name', count(*) FILTER (WHERE full_name IS NULL) FROM customers
  UNION ALL SELECT 'customers', 'identity_key', count(*) FILTER (WHERE identity_key IS NULL) FROM customers
  UNION ALL SELECT 'products', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM products
  UNION ALL SELECT 'products', 'product_name', count(*) FILTER (WHERE product_name IS NULL) FROM products
  UNION ALL SELECT 'products', 'category', count(*) FILTER (WHERE category IS NULL) FROM products
  UNION ALL SELECT 'products', 'unit_price', count(*) FILTER (WHERE unit_price IS NULL) FROM products
  UNION ALL SELECT 'products', 'product_key', count(*) FILTER (WHERE product_key IS NULL) FROM products
  UNION ALL SELECT 'orders', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM orders_t
  UNION ALL SELECT 'orders', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM orders_t
  UNION ALL SELECT 'orders', 'order_date', count(*) FILTER (WHERE order_date IS NULL) FROM orders_t
  UNION ALL SELECT 'orders', 'status', count(*) FILTER (WHERE status IS NULL) FROM orders_t
  UNION ALL SELECT 'order_items', 'order_item_id', count(*) FILTER (WHERE order_item_id IS NULL) FROM items
  UNION ALL SELECT 'order_items', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM items
  UNION ALL SELECT 'order_items', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM items
  UNION ALL SELECT 'order_items', 'quantity', count(*) FILTER (WHERE quantity IS NULL) FROM items
  UNION ALL SELECT 'order_items', 'unit_price', count(*) FILTER (WHERE unit_price IS NULL) FROM items"""

_UNIQUE_ROWS = """
  SELECT 'customers' AS table_name, 'customer_id' AS column_name, CAST(customer_id AS VARCHAR) AS value, count(*) AS copies
    FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
  UNION ALL SELECT 'customers', 'email', email, count(*) FROM customers WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
  UNION ALL SELECT 'customers', 'identity_key', identity_key, count(*) FROM customers
    WHERE identity_key IS NOT NULL GROUP BY identity_key HAVING count(*) > 1
  UNION ALL SELECT 'products', 'product_id', CAST(product_id AS VARCHAR), count(*) FROM products
    WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
  UNION ALL SELECT 'products', 'product_key', product_key, count(*) FROM products
    WHERE product_key IS NOT NULL GROUP BY product_key HAVING count(*) > 1
  UNION ALL SELECT 'orders', 'order_id', CAST(order_id AS VARCHAR), count(*) FROM orders_t
    WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
  UNION ALL SELECT 'order_items', 'order_item_id', CAST(order_item_id AS VARCHAR), count(*) FROM items
    WHERE order_item_id IS NOT NULL GROUP BY order_item_id HAVING count(*) > 1"""

_FK_ROWS = """
  SELECT 'orders' AS child_table, 'customer_id' AS fk_column, o.order_id AS child_id, o.customer_id AS missing_value
    FROM orders_t o WHERE o.customer_id IS NOT NULL AND o.customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
  UNION ALL SELECT 'order_items', 'order_id', i.order_item_id, i.order_id FROM items i
    WHERE i.order_id IS NOT NULL AND i.order_id NOT IN (SELECT order_id FROM orders_t WHERE order_id IS NOT NULL)
  UNION ALL SELECT 'order_items', 'product_id', i.order_item_id, i.product_id FROM items i
    WHERE i.product_id IS NOT NULL AND i.product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)"""

_CHECK_ROWS = """
  SELECT 'orders' AS table_name, 'status_in_vocabulary' AS rule,
         count(*) FILTER (WHERE status NOT IN ('Pending', 'Shipped', 'Delivered', 'Cancelled')) AS violations FROM orders_t
  UNION ALL SELECT 'order_items', 'quantity_positive', count(*) FILTER (WHERE quantity <= 0) FROM items"""

_REPORT = f"""
report AS (
  SELECT table_name, 'not_null' AS rule, column_name, violations FROM ({_NOT_NULL_ROWS})
  UNION ALL
  SELECT t.table_name, 'unique', t.column_name, CAST(coalesce(sum(u.copies), 0) AS BIGINT)
  FROM (VALUES ('customers', 'customer_id'), ('customers', 'email'), ('customers', 'identity_key'),
               ('products', 'product_id'), ('products', 'product_key'), ('orders', 'order_id'),
               ('order_items', 'order_item_id')) t(table_name, column_name)
  LEFT JOIN ({_UNIQUE_ROWS}) u USING (table_name, column_name)
  GROUP BY t.table_name, t.column_name
  UNION ALL
  SELECT c.table_name, 'check', CASE c.rule WHEN 'status_in_vocabulary' THEN 'status' ELSE 'quantity' END,
         c.violations FROM ({_CHECK_ROWS}) c
  UNION ALL
  SELECT f.table_name, 'foreign_key', f.column_name, CAST(count(o.child_id) AS BIGINT)
  FROM (VALUES ('orders', 'customer_id'), ('order_items', 'order_id'), ('order_items', 'product_id'))
       f(table_name, column_name)
  LEFT JOIN ({_FK_ROWS}) o ON o.child_table = f.table_name AND o.fk_column = f.column_name
  GROUP BY f.table_name, f.column_name
)"""

_RAW_COLS = ("order_id", "customer_name", "email", "phone", "city", "state", "product_name", "category",
             "unit_price", "quantity", "order_date", "status")


def _per_column(select_one: str) -> str:
    """UNION ALL of ``select_one`` with ``{c}`` replaced by each export text column."""
    return "\nUNION ALL\n".join(select_one.format(c=c) for c in _RAW_COLS)


_LINEAGE = """
p1_gone AS (
  SELECT s.row_seq AS removed_row_seq, k.row_seq AS kept_row_seq, s.order_id AS r_oid, k.order_id AS k_oid
  FROM staged s JOIN p1 k
    ON coalesce(s.clean_email, s.raw_name) IS NOT DISTINCT FROM coalesce(k.clean_email, k.raw_name)
   AND s.product_key IS NOT DISTINCT FROM k.product_key
   AND s.clean_order_date IS NOT DISTINCT FROM k.clean_order_date
   AND s.clean_quantity IS NOT DISTINCT FROM k.clean_quantity
  WHERE s.row_seq NOT IN (SELECT row_seq FROM p1)
),
p2_gone AS (
  SELECT s.row_seq AS removed_row_seq, k.row_seq AS kept_row_seq, s.order_id AS r_oid
  FROM p1 s JOIN p2 k ON s.order_id IS NOT DISTINCT FROM k.order_id
  WHERE s.row_seq NOT IN (SELECT row_seq FROM p2)
),
lineage AS (
  SELECT removed_row_seq, CAST(1 AS BIGINT) AS pass, kept_row_seq, coalesce(r_oid = k_oid, false) AS same_order_id
  FROM p1_gone
  UNION ALL
  SELECT removed_row_seq, 2, kept_row_seq, r_oid IS NOT NULL FROM p2_gone
)"""

_DEAD = """
dead AS (
  SELECT s.row_seq, 'order_id_invalid' AS reason, e.order_id AS raw_value
    FROM staged s JOIN export_rows e USING (row_seq) WHERE s.order_id IS NULL
  UNION ALL SELECT s.row_seq, 'date_unparsed', e.order_date
    FROM staged s JOIN export_rows e USING (row_seq) WHERE s.clean_order_date IS NULL
  UNION ALL SELECT s.row_seq, 'price_invalid', e.unit_price
    FROM staged s JOIN export_rows e USING (row_seq) WHERE s.clean_unit_price IS NULL
  UNION ALL SELECT s.row_seq, 'quantity_invalid', e.quantity
    FROM staged s JOIN export_rows e USING (row_seq) WHERE s.clean_quantity IS NULL OR s.clean_quantity <= 0
  UNION ALL SELECT s.row_seq, 'no_identity', e.customer_name
    FROM staged s JOIN export_rows e USING (row_seq)
    WHERE s.clean_email IS NULL AND s.clean_phone IS NULL AND (s.raw_name IS NULL OR s.raw_name = '')
)"""

_FLAT = """
flat AS (
  SELECT o.o_orderkey AS order_key, c.c_custkey AS customer_key, replace(c.c_name, '#', ' ') AS customer_name,
         n.n_name AS city, substr(r.r_name, 1, 2) AS state, p.p_name AS product_name, p.p_type AS category,
         CAST(round(CAST(p.p_retailprice AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS unit_price,
         CAST(o.o_orderdate AS DATE) AS order_date
  FROM orders o JOIN customer c ON o.o_custkey = c.c_custkey
  JOIN nation n ON c.c_nationkey = n.n_nationkey JOIN region r ON n.n_regionkey = r.r_regionkey
  JOIN part p ON p.p_partkey = o.o_orderkey % (SELECT count(*) FROM part)
),
copied AS (
  SELECT f.*, CAST(c.copy AS BIGINT) AS copy FROM flat f,
    (VALUES (0), (1), (2)) c(copy)
  WHERE c.copy = 0 OR (c.copy = 1 AND f.order_key % 13 = 0) OR (c.copy = 2 AND f.order_key % 25 = 0)
)"""

ORACLE_SQL.update({
    "check_not_null": _with(TABLES_CTE, _NOT_NULL_ROWS),
    "check_unique": _with(TABLES_CTE, _UNIQUE_ROWS),
    "check_predicates": _with(TABLES_CTE, _CHECK_ROWS),
    "check_foreign_keys": _with(TABLES_CTE, _FK_ROWS),
    "load_validated_tables": _with(TABLES_CTE + "," + _REPORT, "SELECT * FROM report"),
    "normalize_export": _with(TABLES_CTE + "," + _REPORT, """
        SELECT t.table_name, t.row_count, CAST(coalesce(sum(r.violations), 0) AS BIGINT) AS violations
        FROM (SELECT 'customers' AS table_name, count(*) AS row_count FROM customers
              UNION ALL SELECT 'products', count(*) FROM products
              UNION ALL SELECT 'orders', count(*) FROM orders_t
              UNION ALL SELECT 'order_items', count(*) FROM items) t
        LEFT JOIN report r USING (table_name) GROUP BY t.table_name, t.row_count"""),
    "audit_join_loss": _with(TABLES_CTE, """
        SELECT 'products' AS dimension, 'raw_product_name' AS join_key, count(*) AS input_rows,
               count(*) FILTER (WHERE raw_product_name IS NULL
                                OR raw_product_name NOT IN (SELECT product_name FROM products WHERE product_name IS NOT NULL))
                 AS dropped_rows FROM ident
        UNION ALL SELECT 'products', 'product_key', count(*),
               count(*) FILTER (WHERE product_key IS NULL
                                OR product_key NOT IN (SELECT product_key FROM products WHERE product_key IS NOT NULL)) FROM ident
        UNION ALL SELECT 'customers', 'clean_email', count(*),
               count(*) FILTER (WHERE clean_email IS NULL
                                OR clean_email NOT IN (SELECT email FROM customers WHERE email IS NOT NULL)) FROM ident
        UNION ALL SELECT 'customers', 'identity_key', count(*),
               count(*) FILTER (WHERE identity_key IS NULL
                                OR identity_key NOT IN (SELECT identity_key FROM customers WHERE identity_key IS NOT NULL)) FROM ident"""),
    "table_counts": ORACLE_SQL["table_counts"],
    "count_missing_values": _per_column(
        "SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL OR lower(trim({c}, ' ')) IN ('', 'n/a')) "
        "AS missing_rows FROM export_rows"),
    "column_profile": _per_column(
        "SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
        "count(*) FILTER (WHERE {c} IS NOT NULL AND trim({c}, ' ') = '') AS blanks, "
        "count(DISTINCT {c}) AS distinct_values, CAST(min(length({c})) AS BIGINT) AS min_length, "
        "CAST(max(length({c})) AS BIGINT) AS max_length FROM export_rows"),
    "count_spellings": _with(TABLES_CTE, """
        SELECT 'email' AS field, (SELECT count(DISTINCT email) FROM export_rows) AS before_count,
               (SELECT count(DISTINCT email) FROM customers) AS after_count
        UNION ALL SELECT 'phone', (SELECT count(DISTINCT phone) FROM export_rows),
               (SELECT count(DISTINCT phone) FROM customers)
        UNION ALL SELECT 'product', (SELECT count(*) FROM (SELECT DISTINCT product_name, category FROM export_rows)),
               (SELECT count(*) FROM (SELECT DISTINCT product_name, category FROM products))
        UNION ALL SELECT 'status', (SELECT count(DISTINCT status) FROM export_rows),
               (SELECT count(DISTINCT status) FROM orders_t)"""),
    "date_format_breakdown": _with(STAGED_CTE, r"""
        SELECT CASE WHEN s.clean_order_date IS NULL THEN 'none'
                    WHEN regexp_matches(x._d, '^[0-9]{4}-') THEN 'yyyy-M-d'
                    WHEN regexp_matches(x._d, '/[0-9]{4}$') THEN 'M/d/yyyy'
                    WHEN regexp_matches(x._d, '-[0-9]{4}$') THEN 'd-M-yyyy'
                    ELSE 'M/d/yy' END AS date_format,
               count(*) AS rows,
               count(*) FILTER (WHERE regexp_matches(e.order_date, '^[ \t\n\r\f\v]|[ \t\n\r\f\v]$')) AS padded_rows
        FROM staged s JOIN stripped x USING (row_seq) JOIN export_rows e USING (row_seq) GROUP BY 1"""),
    "data_quality_scorecard": _with(STAGED_CTE + """,
m AS (
  SELECT s.*, e.order_id AS r_order_id, e.phone AS r_phone, e.unit_price AS r_unit_price,
         e.quantity AS r_quantity, e.order_date AS r_order_date, e.status AS r_status
  FROM staged s JOIN export_rows e USING (row_seq)
)""", """
        SELECT column_name, rows, missing, invalid, 100.0 * (rows - missing - invalid) / rows AS valid_pct FROM (
          SELECT 'order_id' AS column_name, count(*) AS rows,
                 count(*) FILTER (WHERE r_order_id IS NULL OR lower(trim(r_order_id, ' ')) IN ('', 'n/a')) AS missing,
                 count(*) FILTER (WHERE NOT (r_order_id IS NULL OR lower(trim(r_order_id, ' ')) IN ('', 'n/a'))
                                  AND order_id IS NULL) AS invalid FROM m
          UNION ALL SELECT 'phone', count(*),
                 count(*) FILTER (WHERE r_phone IS NULL OR lower(trim(r_phone, ' ')) IN ('', 'n/a')),
                 count(*) FILTER (WHERE NOT (r_phone IS NULL OR lower(trim(r_phone, ' ')) IN ('', 'n/a'))
                                  AND clean_phone IS NULL) FROM m
          UNION ALL SELECT 'unit_price', count(*),
                 count(*) FILTER (WHERE r_unit_price IS NULL OR lower(trim(r_unit_price, ' ')) IN ('', 'n/a')),
                 count(*) FILTER (WHERE NOT (r_unit_price IS NULL OR lower(trim(r_unit_price, ' ')) IN ('', 'n/a'))
                                  AND clean_unit_price IS NULL) FROM m
          UNION ALL SELECT 'quantity', count(*),
                 count(*) FILTER (WHERE r_quantity IS NULL OR lower(trim(r_quantity, ' ')) IN ('', 'n/a')),
                 count(*) FILTER (WHERE NOT (r_quantity IS NULL OR lower(trim(r_quantity, ' ')) IN ('', 'n/a'))
                                  AND (clean_quantity IS NULL OR clean_quantity <= 0)) FROM m
          UNION ALL SELECT 'order_date', count(*),
                 count(*) FILTER (WHERE r_order_date IS NULL OR lower(trim(r_order_date, ' ')) IN ('', 'n/a')),
                 count(*) FILTER (WHERE NOT (r_order_date IS NULL OR lower(trim(r_order_date, ' ')) IN ('', 'n/a'))
                                  AND clean_order_date IS NULL) FROM m
          UNION ALL SELECT 'status', count(*),
                 count(*) FILTER (WHERE r_status IS NULL OR lower(trim(r_status, ' ')) IN ('', 'n/a')),
                 count(*) FILTER (WHERE NOT (r_status IS NULL OR lower(trim(r_status, ' ')) IN ('', 'n/a'))
                                  AND lower(trim(r_status, ' ')) NOT IN ('shipped', 'delivered', 'cancelled', 'pending'))
                 FROM m)"""),
    "find_key_conflicts": _with(PASSES_CTE, """
        SELECT order_id, count(*) AS copies, list_sort(list_filter([
            CASE WHEN count(DISTINCT clean_category) > 1 OR count(clean_category) NOT IN (0, count(*)) THEN 'clean_category' END,
            CASE WHEN count(DISTINCT clean_city) > 1 OR count(clean_city) NOT IN (0, count(*)) THEN 'clean_city' END,
            CASE WHEN count(DISTINCT clean_email) > 1 OR count(clean_email) NOT IN (0, count(*)) THEN 'clean_email' END,
            CASE WHEN count(DISTINCT clean_order_date) > 1 OR count(clean_order_date) NOT IN (0, count(*)) THEN 'clean_order_date' END,
            CASE WHEN count(DISTINCT clean_phone) > 1 OR count(clean_phone) NOT IN (0, count(*)) THEN 'clean_phone' END,
            CASE WHEN count(DISTINCT clean_quantity) > 1 OR count(clean_quantity) NOT IN (0, count(*)) THEN 'clean_quantity' END,
            CASE WHEN count(DISTINCT clean_state) > 1 OR count(clean_state) NOT IN (0, count(*)) THEN 'clean_state' END,
            CASE WHEN count(DISTINCT clean_status) > 1 OR count(clean_status) NOT IN (0, count(*)) THEN 'clean_status' END,
            CASE WHEN count(DISTINCT clean_unit_price) > 1 OR count(clean_unit_price) NOT IN (0, count(*)) THEN 'clean_unit_price' END,
            CASE WHEN count(DISTINCT product_key) > 1 OR count(product_key) NOT IN (0, count(*)) THEN 'product_key' END,
            CASE WHEN count(DISTINCT raw_name) > 1 OR count(raw_name) NOT IN (0, count(*)) THEN 'raw_name' END,
            CASE WHEN count(DISTINCT raw_product_name) > 1 OR count(raw_product_name) NOT IN (0, count(*)) THEN 'raw_product_name' END
          ], lambda x: x IS NOT NULL)) AS differing_columns
        FROM p1 WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1"""),
    "dedup_lineage": _with(PASSES_CTE + "," + _LINEAGE, "SELECT * FROM lineage"),
    "row_lineage": _with(TABLES_CTE + "," + _LINEAGE, """
        SELECT s.row_seq, coalesce(l2.kept_row_seq, l1.kept_row_seq, s.row_seq) = s.row_seq AS kept,
               f.order_id, c.customer_id, p.product_id
        FROM staged s
        LEFT JOIN lineage l1 ON l1.pass = 1 AND l1.removed_row_seq = s.row_seq
        LEFT JOIN lineage l2 ON l2.pass = 2 AND l2.removed_row_seq = coalesce(l1.kept_row_seq, s.row_seq)
        LEFT JOIN ident f ON f.row_seq = coalesce(l2.kept_row_seq, l1.kept_row_seq, s.row_seq)
        LEFT JOIN customers c ON c.identity_key = f.identity_key
        LEFT JOIN products p ON p.product_key = f.product_key"""),
    "resend_delay_distribution": _with(PASSES_CTE + "," + _LINEAGE, """
        SELECT CAST(floor(epoch_us(fr.received_at - fk.received_at) / 86400000000.0) AS BIGINT) AS delay_days,
               count(*) AS copies
        FROM lineage l
        JOIN staged sr ON sr.row_seq = l.removed_row_seq JOIN export_files fr ON fr.file_id = sr.file_id
        JOIN staged sk ON sk.row_seq = l.kept_row_seq JOIN export_files fk ON fk.file_id = sk.file_id
        WHERE l.pass = 1 AND l.same_order_id GROUP BY 1"""),
    "quarantine_bad_rows": _with(STAGED_CTE + "," + _DEAD, "SELECT * FROM dead"),
    "review_sample_per_defect": _with(STAGED_CTE + "," + _DEAD, """
        SELECT reason, row_seq, raw_value, h FROM (
          SELECT *, row_number() OVER (PARTITION BY reason ORDER BY h, row_seq) AS _rn FROM (
            SELECT *, CAST((CAST(row_seq AS HUGEINT) * 2654435761) % 4294967296 AS BIGINT) AS h FROM dead))
        WHERE _rn <= 50"""),
    "duplicate_file_deliveries": """
        WITH names AS (
          SELECT file_name, count(*) AS deliveries, list_sort(list(file_id)) AS file_ids
          FROM export_files GROUP BY file_name HAVING count(*) > 1
        ),
        per_file AS (
          SELECT f.file_name, f.file_id, e.order_id, e.customer_name, e.email, e.phone, e.city, e.state,
                 e.product_name, e.category, e.unit_price, e.quantity, e.order_date, e.status, count(*) AS n
          FROM export_rows e JOIN export_files f USING (file_id) JOIN names USING (file_name)
          GROUP BY ALL
        ),
        per_line AS (
          SELECT file_name, count(*) AS files, min(n) AS lo, max(n) AS hi
          FROM per_file GROUP BY file_name, order_id, customer_name, email, phone, city, state, product_name,
                                 category, unit_price, quantity, order_date, status
        )
        SELECT n.file_name, n.deliveries, n.file_ids,
               coalesce(bool_and(l.files = n.deliveries AND l.lo = l.hi), true) AS same_lines
        FROM names n LEFT JOIN per_line l USING (file_name) GROUP BY n.file_name, n.deliveries, n.file_ids""",
    "customer_changes_since_last_load": _with(TABLES_CTE, """
        SELECT coalesce(o.identity_key, n.identity_key) AS identity_key,
               CASE WHEN o.identity_key IS NULL THEN 'new' WHEN n.identity_key IS NULL THEN 'absent' ELSE 'changed' END
                 AS change,
               CASE WHEN o.identity_key IS NULL OR n.identity_key IS NULL THEN CAST([] AS VARCHAR[])
                    ELSE list_filter([
                      CASE WHEN o.city IS DISTINCT FROM n.city THEN 'city' END,
                      CASE WHEN o.email IS DISTINCT FROM n.email THEN 'email' END,
                      CASE WHEN o.full_name IS DISTINCT FROM n.full_name THEN 'full_name' END,
                      CASE WHEN o.phone IS DISTINCT FROM n.phone THEN 'phone' END,
                      CASE WHEN o.state IS DISTINCT FROM n.state THEN 'state' END], lambda x: x IS NOT NULL) END
                 AS changed_columns
        FROM customer_master o FULL JOIN customers n ON o.identity_key = n.identity_key
        WHERE o.identity_key IS NULL OR n.identity_key IS NULL
           OR o.city IS DISTINCT FROM n.city OR o.email IS DISTINCT FROM n.email
           OR o.full_name IS DISTINCT FROM n.full_name OR o.phone IS DISTINCT FROM n.phone
           OR o.state IS DISTINCT FROM n.state"""),
    "product_changes_since_last_load": _with(TABLES_CTE, """
        SELECT coalesce(o.product_key, n.product_key) AS product_key,
               CASE WHEN o.product_key IS NULL THEN 'new' WHEN n.product_key IS NULL THEN 'absent' ELSE 'changed' END
                 AS change,
               CASE WHEN o.product_key IS NULL OR n.product_key IS NULL THEN CAST([] AS VARCHAR[])
                    ELSE list_filter([
                      CASE WHEN o.category IS DISTINCT FROM n.category THEN 'category' END,
                      CASE WHEN o.product_name IS DISTINCT FROM n.product_name THEN 'product_name' END,
                      CASE WHEN o.unit_price IS DISTINCT FROM n.unit_price THEN 'unit_price' END],
                      lambda x: x IS NOT NULL) END AS changed_columns
        FROM product_master o FULL JOIN products n ON o.product_key = n.product_key
        WHERE o.product_key IS NULL OR n.product_key IS NULL OR o.category IS DISTINCT FROM n.category
           OR o.product_name IS DISTINCT FROM n.product_name OR o.unit_price IS DISTINCT FROM n.unit_price"""),
    "upsert_customer_master": _with(TABLES_CTE, """
        SELECT o.customer_id, n.full_name, n.email, n.phone, n.city, n.state, o.identity_key,
               CASE WHEN o.full_name IS DISTINCT FROM n.full_name OR o.email IS DISTINCT FROM n.email
                      OR o.phone IS DISTINCT FROM n.phone OR o.city IS DISTINCT FROM n.city
                      OR o.state IS DISTINCT FROM n.state THEN 'updated' ELSE 'unchanged' END AS change
        FROM customer_master o JOIN customers n USING (identity_key)
        UNION ALL
        SELECT o.customer_id, o.full_name, o.email, o.phone, o.city, o.state, o.identity_key, 'unchanged'
        FROM customer_master o WHERE o.identity_key NOT IN (SELECT identity_key FROM customers)
        UNION ALL
        SELECT (SELECT coalesce(max(customer_id), 0) FROM customer_master)
                 + row_number() OVER (ORDER BY n.customer_id),
               n.full_name, n.email, n.phone, n.city, n.state, n.identity_key, 'inserted'
        FROM customers n WHERE n.identity_key NOT IN (SELECT identity_key FROM customer_master)"""),
    "upsert_product_master": _with(TABLES_CTE, """
        SELECT o.product_id, n.product_name, n.category, n.unit_price, o.product_key,
               CASE WHEN o.product_name IS DISTINCT FROM n.product_name OR o.category IS DISTINCT FROM n.category
                      OR o.unit_price IS DISTINCT FROM n.unit_price THEN 'updated' ELSE 'unchanged' END AS change
        FROM product_master o JOIN products n USING (product_key)
        UNION ALL
        SELECT o.product_id, o.product_name, o.category, o.unit_price, o.product_key, 'unchanged'
        FROM product_master o WHERE o.product_key NOT IN (SELECT product_key FROM products)
        UNION ALL
        SELECT (SELECT coalesce(max(product_id), 0) FROM product_master) + row_number() OVER (ORDER BY n.product_key),
               n.product_name, n.category, n.unit_price, n.product_key, 'inserted'
        FROM products n WHERE n.product_key NOT IN (SELECT product_key FROM product_master)"""),
    "name_only_identity_review": _with(TABLES_CTE, """
        SELECT c.customer_id, c.identity_key,
               (SELECT count(*) FROM orders_t o WHERE o.customer_id = c.customer_id) AS orders,
               (SELECT count(DISTINCT i.clean_city) FROM ident i WHERE i.identity_key = c.identity_key) AS cities
        FROM customers c WHERE c.email IS NULL AND c.phone IS NULL"""),
    "customer_contact_history": _with(PASSES_CTE, """
        SELECT identity_key, CAST(version AS BIGINT) AS version, clean_phone AS phone, clean_city AS city,
               clean_state AS state, min(order_id) AS first_order_id, max(order_id) AS last_order_id,
               count(*) AS orders, version = max(version) OVER (PARTITION BY identity_key) AS is_current
        FROM (
          SELECT *, sum(CASE WHEN prev_ok THEN 0 ELSE 1 END) OVER (PARTITION BY identity_key ORDER BY order_id) AS version
          FROM (
            SELECT *, (lag(clean_phone) OVER w IS NOT DISTINCT FROM clean_phone
                       AND lag(clean_city) OVER w IS NOT DISTINCT FROM clean_city
                       AND lag(clean_state) OVER w IS NOT DISTINCT FROM clean_state
                       AND lag(order_id) OVER w IS NOT NULL) AS prev_ok
            FROM ident WHERE identity_key IS NOT NULL AND order_id IS NOT NULL
            WINDOW w AS (PARTITION BY identity_key ORDER BY order_id)))
        GROUP BY identity_key, version, clean_phone, clean_city, clean_state"""),
    "flatten_export": _with(_FLAT, "SELECT * FROM flat"),
    "inject_duplicates": _with(_FLAT, """
        SELECT order_key, copy, CAST((CAST(3 * order_key + copy AS HUGEINT) * 1103515245) % 2147483647 AS BIGINT) AS seq,
               CAST(1001 + 2 * order_key + CASE WHEN copy = 2 THEN 1 ELSE 0 END AS VARCHAR) AS order_id
        FROM copied"""),
    "inject_missing": _with(_FLAT, """
        SELECT order_key, copy, (3 * order_key + copy) % 47 = 0 AS email_na, (3 * order_key + copy) % 31 = 0 AS phone_empty,
               (3 * order_key + copy) % 67 = 0 AS quantity_empty FROM copied"""),
    "ingest_export_files": """
        SELECT e.row_seq, e.file_id, f.file_name, f.source_system, f.received_at, e.order_id, e.customer_name,
               e.email, e.phone, e.city, e.state, e.product_name, e.category, e.unit_price, e.quantity,
               e.order_date, e.status
        FROM export_rows e JOIN export_files f USING (file_id)""",
    "incremental_file_load": """
        SELECT f.file_id, f.received_at, CAST(count(e.row_seq) AS BIGINT) AS rows_read
        FROM export_files f LEFT JOIN export_rows e USING (file_id) GROUP BY f.file_id, f.received_at""",
    "stream_clean_export": _with(STAGED_CTE, """
        SELECT row_seq, order_id, clean_email, clean_phone, product_key, clean_order_date, clean_status FROM staged"""),
    "stream_dedup_first_arrival": _with(PASSES_CTE, """
        SELECT row_seq, order_id, clean_email, product_key, clean_order_date, clean_quantity FROM p1"""),
    "stream_latest_status": _with(STAGED_CTE, """
        SELECT order_id, arg_max(clean_status, row_seq) AS clean_status, max(row_seq) AS row_seq, count(*) AS updates
        FROM staged WHERE order_id IS NOT NULL GROUP BY order_id"""),
    "stream_arrivals_by_day": _with(STAGED_CTE, """
        SELECT CAST(f.received_at AS DATE) AS received_date, f.source_system, count(*) AS lines,
               count(*) FILTER (WHERE s.order_id IS NOT NULL AND s.row_seq = (
                   SELECT min(s2.row_seq) FROM staged s2 WHERE s2.order_id = s.order_id)) AS new_orders
        FROM staged s JOIN export_files f USING (file_id) GROUP BY 1, 2"""),
    "export_tables_csv": ORACLE_SQL["table_counts"],
})

ORACLE_SQL["orders_without_identity"] = _with(TABLES_CTE, """
    SELECT i.row_seq, i.order_id, i.raw_name, t.order_item_id, t.product_id, t.quantity, t.unit_price
    FROM ident i LEFT JOIN items t ON t.order_id IS NOT DISTINCT FROM i.order_id
    WHERE i.identity_key IS NULL""")

ORACLE_SQL.update({
    "fill_missing_prices": _with(PASSES_CTE, """
        SELECT row_seq, order_id, product_key, unit_price, price_row_seq FROM (
          SELECT a.row_seq, a.order_id, a.product_key,
                 coalesce(a.clean_unit_price, b.clean_unit_price) AS unit_price,
                 CASE WHEN a.clean_unit_price IS NULL THEN b.row_seq ELSE a.row_seq END AS price_row_seq,
                 row_number() OVER (PARTITION BY a.row_seq ORDER BY b.clean_order_date DESC, b.row_seq DESC) AS _rn
          FROM p2 a LEFT JOIN p2 b ON a.clean_unit_price IS NULL AND b.clean_unit_price IS NOT NULL
               AND a.product_key = b.product_key AND b.clean_order_date <= a.clean_order_date) WHERE _rn = 1"""),
    "misspelt_customer_emails": _with(TABLES_CTE, """
        SELECT a.customer_id, b.customer_id AS other_customer_id, a.email, b.email AS other_email,
               CAST(levenshtein(a.email, b.email) AS BIGINT) AS edits, coalesce(a.phone = b.phone, false) AS same_phone
        FROM customers a
        JOIN customers b
          ON a.customer_id < b.customer_id AND abs(length(a.email) - length(b.email)) <= 2
        WHERE levenshtein(a.email, b.email) BETWEEN 1 AND 2"""),
    "missed_duplicate_sales": _with(PASSES_CTE + """,
        sales AS (
          SELECT s.*, lower(s.raw_name) AS name, CASE WHEN trim(e.quantity, ' ') <> '' THEN s.clean_quantity END AS given
          FROM p2 s JOIN export_rows e USING (row_seq))""", """
        SELECT b.row_seq, b.order_id, min(a.row_seq) AS original_row_seq,
               CAST(any_value(CAST(b.clean_quantity AS DECIMAL(20,0)) * b.clean_unit_price) AS DECIMAL(38,2)) AS surplus_value
        FROM sales a JOIN sales b
          ON a.product_key = b.product_key AND a.clean_order_date = b.clean_order_date
         AND a.clean_unit_price = b.clean_unit_price AND a.name = b.name AND a.row_seq < b.row_seq
        WHERE a.product_key <> '' AND a.name <> ''
          AND coalesce(a.clean_email = b.clean_email, true) AND coalesce(a.clean_phone = b.clean_phone, true)
          AND coalesce(a.given = b.given, true)
        GROUP BY b.row_seq, b.order_id"""),
    "stream_close_order_days": _with(STAGED_CTE, """
        SELECT clean_order_date AS order_date, count(*) FILTER (WHERE NOT late) AS lines,
               count(DISTINCT order_id) FILTER (WHERE NOT late) AS orders, count(*) FILTER (WHERE late) AS late_lines
        FROM (SELECT s.*, CAST(f.received_at AS DATE) - s.clean_order_date > 7 AS late
              FROM staged s JOIN export_files f USING (file_id) WHERE s.clean_order_date IS NOT NULL)
        GROUP BY 1"""),
    "stream_release_complete_files": """
        SELECT e.row_seq, e.file_id, f.source_system, f.received_at
        FROM export_rows e JOIN export_files f USING (file_id)
        WHERE f.declared_rows IS NULL
           OR f.declared_rows <= (SELECT count(*) FROM export_rows x WHERE x.file_id = f.file_id)""",
    "revenue_cube": _with(TABLES_CTE + """,
        cells AS (
          SELECT p.category, c.state, CAST(date_trunc('month', o.order_date) AS DATE) AS month, c.customer_id, l._v
          FROM lines l JOIN products p USING (product_id) JOIN orders_t o USING (order_id) JOIN customers c USING (customer_id))""", f"""
        SELECT coalesce(nullif(concat_ws(',', CASE WHEN grouping(category) = 0 THEN 'category' END,
                 CASE WHEN grouping(state) = 0 THEN 'state' END, CASE WHEN grouping(month) = 0 THEN 'month' END), ''), 'total') AS level,
               category, state, month, {_REV} AS revenue, count(*) AS lines, count(DISTINCT customer_id) AS customers
        FROM cells GROUP BY CUBE (category, state, month) HAVING count(*) > 0"""),
    "active_customers_by_day": _with(TABLES_CTE + """,
        dated AS (SELECT DISTINCT customer_id, order_date AS d FROM orders_t WHERE order_date <> DATE '1900-01-01'),
        days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM dated),
        active AS (SELECT DISTINCT day, customer_id FROM days JOIN dated ON d BETWEEN day - 27 AND day),
        eve AS (SELECT DISTINCT day, customer_id FROM days JOIN dated ON d BETWEEN day - 28 AND day - 1)""", """
        SELECT coalesce(a.day, e.day) AS day, count(a.day) AS active_customers,
               count(*) FILTER (WHERE e.day IS NULL) AS gained, count(*) FILTER (WHERE a.day IS NULL) AS lost
        FROM active a FULL JOIN eve e ON a.day = e.day AND a.customer_id = e.customer_id GROUP BY 1"""),
    "order_status_by_day": _with(STAGED_CTE + """,
        seen AS (
          SELECT s.order_id, s.clean_status, s.row_seq, f.received_at, CAST(f.received_at AS DATE) AS d
          FROM staged s JOIN export_files f USING (file_id) WHERE s.order_id IS NOT NULL),
        spans AS (
          SELECT clean_status, d, lead(d) OVER (PARTITION BY order_id ORDER BY received_at, row_seq) AS until FROM seen)""", """
        SELECT day, clean_status AS status, count(*) AS orders
        FROM (SELECT DISTINCT CAST(received_at AS DATE) AS day FROM export_files)
        JOIN spans ON d <= day AND (until IS NULL OR until > day) GROUP BY 1, 2"""),
    "delivery_gaps": _with(STAGED_CTE + """,
        gaps AS (
          SELECT source_system, received_at AS gap_start,
                 lead(received_at) OVER (PARTITION BY source_system ORDER BY received_at, file_id) AS gap_end
          FROM export_files QUALIFY gap_end - gap_start > INTERVAL 168 HOUR),
        dated AS (
          SELECT f.source_system, f.received_at, s.order_id, s.clean_order_date
          FROM staged s JOIN export_files f USING (file_id))""", """
        SELECT g.source_system, g.gap_start, g.gap_end, count(l.received_at) AS lines, count(DISTINCT l.order_id) AS orders,
               min(l.received_at) AS first_received_at
        FROM gaps g LEFT JOIN dated l ON l.source_system = g.source_system
             AND l.clean_order_date > CAST(g.gap_start AS DATE) AND l.clean_order_date < CAST(g.gap_end AS DATE)
        GROUP BY 1, 2, 3"""),
})
