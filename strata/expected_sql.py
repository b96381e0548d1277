"""DuckDB SQL stating what the lakehouse tables hold, used to test the Spark jobs.

Each ``*_SQL`` constant is one self-contained DuckDB statement over the raw
landing tables (registered as views named ``landing_customers`` and so on,
plus ``repo_files``). It re-derives a published table with plain SQL and
window functions, independently of the Spark code, so tests can compare the
two row for row. Shared steps (decoding a feed, standardizing it) are written
once below as common table expressions and combined per statement.
"""

from __future__ import annotations

from strata.sources.schemas import FEEDS, Feed

_ISO = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"
_ZONE = r"(Z|[+-]\d{2}:\d{2})$"


def _path(name: str) -> str:
    return f"'$.\"{name}\"'"


def _typed(name: str, kind: str) -> str:
    jt = f"json_type(j, {_path(name)})"
    text = f"json_extract_string(j, {_path(name)})"
    raw = f"json_extract(j, {_path(name)})::VARCHAR"
    if kind == "string":
        return f"CASE {jt} WHEN 'VARCHAR' THEN {text} WHEN 'NULL' THEN NULL ELSE {raw} END"
    if kind == "double":
        return f"CASE WHEN {jt} IN ('DOUBLE','UBIGINT','BIGINT','HUGEINT') THEN {raw}::DOUBLE END"
    if kind == "int":
        return f"CASE WHEN {jt} IN ('UBIGINT','BIGINT') THEN TRY_CAST({text} AS INTEGER) END"
    if kind == "boolean":
        return f"CASE WHEN {jt} = 'BOOLEAN' THEN {raw}::BOOLEAN END"
    if kind == "timestamp":
        zoned = f"{text} || CASE WHEN regexp_matches({text}, '{_ZONE}') THEN '' ELSE 'Z' END"
        return (
            f"CASE WHEN {jt} = 'VARCHAR' AND regexp_matches({text}, '{_ISO}') "
            f"THEN TRY_CAST({zoned} AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END"
        )
    raise ValueError(kind)


def bronze_cte(feed: Feed) -> str:
    """Decoded bronze rows of a feed, with arrival columns."""
    names = feed.names
    typed = ",\n      ".join(
        f"CASE WHEN is_obj THEN {_typed(n, k)} END AS {n}" for n, k in feed.fields
    )
    ill = ", ".join(
        f"CASE WHEN is_obj AND json_type(j, {_path(n)}) IS NOT NULL "
        f"AND json_type(j, {_path(n)}) <> 'NULL' AND {n} IS NULL THEN '{n}' END"
        for n in names
    )
    declared = ", ".join(f"'{n}'" for n in names)
    return f"""bronze_{feed.entity} AS (
  SELECT {", ".join(names)},
    CASE WHEN NOT is_obj THEN raw_line
         WHEN len(rescued_keys) > 0 THEN '{{' || array_to_string(list_transform(rescued_keys,
              lambda k: '"' || k || '":' || json_extract(j, '$."' || k || '"')::VARCHAR), ',') || '}}'
    END AS _rescued_data,
    file_path AS _source_file, landed_at, file_path, line_no, is_obj, rescued_keys, raw_line
  FROM (
    SELECT *, CASE WHEN is_obj THEN list_filter(json_keys(j),
        lambda k: NOT list_contains([{declared}], k) OR list_contains(ill_typed, k)) END AS rescued_keys
    FROM (
      SELECT *, list_filter([{ill}], lambda x: x IS NOT NULL) AS ill_typed
      FROM (
        SELECT file_path, line_no, landed_at, raw_line, is_obj, j,
          {typed}
        FROM (SELECT *, CASE WHEN is_obj THEN raw_line ELSE '{{}}' END AS j
          FROM (SELECT *, coalesce(json_valid(raw_line), false)
                  AND json_type(CASE WHEN json_valid(raw_line) THEN raw_line ELSE '0' END) = 'OBJECT' AS is_obj
                FROM landing_{feed.entity} WHERE NOT regexp_matches(raw_line, '^\\s*$')))
      )
    )
  )
)"""


def _money(expr: str) -> str:
    return f"TRY_CAST(TRY_CAST({expr} AS VARCHAR) AS DECIMAL(18,2))"


def _blank(expr: str) -> str:
    return f"({expr} IS NULL OR length({expr}) = 0)"


def _title(expr: str) -> str:
    return (
        f"CASE WHEN {expr} IS NULL THEN NULL ELSE array_to_string(list_transform("
        f"string_split(lower(trim({expr})), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') END"
    )


STD_CUSTOMERS = """std_customers AS (
  SELECT trim(customer_id) AS customer_id, trim(first_name) AS first_name,
    trim(last_name) AS last_name, lower(trim(email)) AS email, trim(city) AS city,
    upper(trim(state)) AS state, trim(region) AS region, created_at, updated_at,
    _rescued_data, _source_file, landed_at, file_path, line_no,
    CASE WHEN customer_id IS NULL OR length(trim(customer_id)) = 0 THEN 'missing_customer_id' END
      AS _validation_error
  FROM bronze_customers
)"""

STD_PRODUCTS = f"""std_products AS (
  SELECT *, CASE
      WHEN {_blank("product_id")} THEN 'missing_product_id'
      WHEN {_blank("product_name")} THEN 'missing_product_name'
      WHEN unit_price IS NULL THEN 'missing_or_invalid_unit_price'
      WHEN unit_price < 0 THEN 'negative_unit_price'
      WHEN active IS NULL THEN 'invalid_active_value' END AS _validation_error
  FROM (
    SELECT trim(product_id) AS product_id, {_title("product_name")} AS product_name,
      {_title("category")} AS category, {_title("subcategory")} AS subcategory,
      CAST({_money("unit_price")} AS DECIMAL(19,2)) AS unit_price,
      CASE WHEN lower(trim(CAST(active AS VARCHAR))) IN ('true','1','yes','y','active') THEN true
           WHEN lower(trim(CAST(active AS VARCHAR))) IN ('false','0','no','n','inactive') THEN false
      END AS active,
      created_at, updated_at, _rescued_data, _source_file, landed_at, file_path, line_no
    FROM bronze_products
  )
)"""

STD_ORDERS = f"""std_orders AS (
  SELECT *, CASE
      WHEN {_blank("order_id")} THEN 'missing_order_id'
      WHEN {_blank("customer_id")} THEN 'missing_customer_id'
      WHEN status IS NULL OR status NOT IN ('PROCESSING','SHIPPED','DELIVERED','CANCELLED')
        THEN 'invalid_status'
      WHEN order_total IS NULL THEN 'missing_or_invalid_order_total'
      WHEN order_total < 0 THEN 'negative_order_total' END AS _validation_error
  FROM (
    SELECT trim(order_id) AS order_id, trim(customer_id) AS customer_id, order_timestamp,
      CAST(order_timestamp AS DATE) AS order_date, upper(trim(status)) AS status,
      upper(trim(payment_method)) AS payment_method, {_money("order_total")} AS order_total,
      _rescued_data, _source_file, landed_at, file_path, line_no
    FROM bronze_orders
  )
)"""

STD_ORDER_ITEMS = f"""std_order_items AS (
  SELECT order_item_id, order_id, product_id, quantity, unit_price,
    coalesce(sent_total, TRY_CAST(quantity * unit_price AS DECIMAL(18,2))) AS line_total,
    _source_file, landed_at, file_path, line_no,
    {_blank("order_item_id")} OR {_blank("order_id")} OR {_blank("product_id")}
      OR quantity IS NULL OR quantity <= 0 OR unit_price IS NULL OR unit_price < 0 AS _dropped
  FROM (
    SELECT trim(order_item_id) AS order_item_id, trim(order_id) AS order_id,
      trim(product_id) AS product_id, quantity, {_money("unit_price")} AS unit_price,
      {_money("line_total")} AS sent_total, _source_file, landed_at, file_path, line_no
    FROM bronze_order_items
  )
)"""

_FIRST = "ROW_NUMBER() OVER (PARTITION BY {keys} ORDER BY landed_at, file_path, line_no) = 1"

SILVER_CUSTOMERS_CTE = f"""silver_customers AS (
  SELECT customer_id, first_name, last_name, email, city, state, region, created_at,
    updated_at, _source_file
  FROM std_customers WHERE _validation_error IS NULL
  QUALIFY {_FIRST.format(keys="customer_id, updated_at")}
)"""

SILVER_PRODUCTS_CTE = f"""silver_products AS (
  SELECT product_id, product_name, category, subcategory, unit_price, active, created_at,
    updated_at, _source_file
  FROM std_products WHERE _validation_error IS NULL
  QUALIFY {_FIRST.format(keys="product_id")}
)"""

SILVER_PRODUCTS_VERSIONED_CTE = f"""silver_products_versioned AS (
  SELECT product_id, product_name, category, subcategory, unit_price, active, created_at,
    updated_at, _source_file
  FROM std_products WHERE _validation_error IS NULL
  QUALIFY {_FIRST.format(keys="product_id, updated_at")}
)"""

SILVER_ORDERS_CTE = f"""silver_orders AS (
  SELECT order_id, customer_id, order_timestamp, order_date, status, payment_method,
    order_total, _source_file, landed_at
  FROM std_orders WHERE _validation_error IS NULL
  QUALIFY {_FIRST.format(keys="order_id")}
)"""

SILVER_ORDER_ITEMS_CTE = f"""silver_order_items AS (
  SELECT order_item_id, order_id, product_id, quantity, unit_price, line_total, _source_file
  FROM std_order_items WHERE NOT _dropped
  QUALIFY {_FIRST.format(keys="order_item_id")}
)"""

DIM_CUSTOMER_CTE = """dim_customer AS (
  SELECT customer_id, concat_ws(' ', first_name, last_name) AS full_name, email, city, state,
    region, created_at, updated_at
  FROM silver_customers
  QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST) = 1
)"""

DIM_PRODUCT_CTE = """dim_product AS (
  SELECT product_id, product_name, category, unit_price, active, updated_at
  FROM silver_products
  QUALIFY ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY updated_at DESC NULLS LAST) = 1
)"""

FACT_ORDERS_CTE = """fact_orders AS (
  SELECT o.order_id, o.customer_id, c.full_name AS customer_name, c.region AS customer_region,
    o.order_timestamp, o.order_date, o.status, o.payment_method, o.order_total
  FROM silver_orders o LEFT JOIN dim_customer c ON o.customer_id = c.customer_id
)"""

FACT_ORDER_ITEMS_CTE = """fact_order_items AS (
  SELECT i.order_item_id, i.order_id, o.customer_id, o.order_date, o.status, i.product_id,
    p.product_name, p.category, i.quantity, i.unit_price AS sale_unit_price, i.line_total
  FROM silver_order_items i
  LEFT JOIN dim_product p ON i.product_id = p.product_id
  LEFT JOIN silver_orders o ON i.order_id = o.order_id
)"""


def _half_up_cents(total: str, count: str) -> str:
    """total / count rounded half up to cents, for non-negative totals."""
    cents = f"((CAST({total} * 100 AS HUGEINT) * 2 + {count}) // (2 * {count}))"
    return f"CAST(CAST({cents} AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2))"


GOLD_DAILY_SALES_CTE = f"""gold_daily_sales AS (
  SELECT order_date, order_count, customer_count, revenue,
    {_half_up_cents("revenue", "order_count")} AS average_order_value
  FROM (
    SELECT order_date, CAST(count(DISTINCT order_id) AS BIGINT) AS order_count,
      CAST(count(DISTINCT customer_id) AS BIGINT) AS customer_count,
      CAST(sum(order_total) AS DECIMAL(38,2)) AS revenue
    FROM fact_orders WHERE status <> 'CANCELLED' GROUP BY order_date
  )
)"""

GOLD_CUSTOMER_METRICS_CTE = """gold_customer_metrics AS (
  SELECT c.customer_id, c.full_name, c.region, coalesce(m.order_count, 0) AS order_count,
    coalesce(m.lifetime_value, CAST(0 AS DECIMAL(38,2))) AS lifetime_value,
    m.most_recent_order_date
  FROM dim_customer c LEFT JOIN (
    SELECT customer_id, CAST(count(DISTINCT order_id) AS BIGINT) AS order_count,
      CAST(sum(order_total) AS DECIMAL(38,2)) AS lifetime_value,
      max(order_date) AS most_recent_order_date
    FROM fact_orders WHERE status <> 'CANCELLED' GROUP BY customer_id
  ) m ON c.customer_id = m.customer_id
)"""

GOLD_PRODUCT_PERFORMANCE_CTE = """gold_product_performance AS (
  SELECT product_id, product_name, category, CAST(sum(quantity) AS BIGINT) AS units_sold,
    CAST(count(DISTINCT order_id) AS BIGINT) AS order_count,
    CAST(sum(line_total) AS DECIMAL(38,2)) AS revenue
  FROM fact_order_items WHERE status <> 'CANCELLED'
  GROUP BY product_id, product_name, category
)"""

# Which shared steps each step needs, so a statement includes only what it uses.
_NEEDS = {
    "std_customers": ["bronze_customers"],
    "std_products": ["bronze_products"],
    "std_orders": ["bronze_orders"],
    "std_order_items": ["bronze_order_items"],
    "silver_customers": ["std_customers"],
    "silver_products": ["std_products"],
    "silver_products_versioned": ["std_products"],
    "silver_orders": ["std_orders"],
    "silver_order_items": ["std_order_items"],
    "dim_customer": ["silver_customers"],
    "dim_product": ["silver_products"],
    "fact_orders": ["silver_orders", "dim_customer"],
    "fact_order_items": ["silver_order_items", "dim_product", "silver_orders"],
    "gold_daily_sales": ["fact_orders"],
    "gold_customer_metrics": ["fact_orders", "dim_customer"],
    "gold_product_performance": ["fact_order_items"],
}
_CTES = {
    **{f"bronze_{e}": bronze_cte(f) for e, f in FEEDS.items()},
    "std_customers": STD_CUSTOMERS,
    "std_products": STD_PRODUCTS,
    "std_orders": STD_ORDERS,
    "std_order_items": STD_ORDER_ITEMS,
    "silver_customers": SILVER_CUSTOMERS_CTE,
    "silver_products": SILVER_PRODUCTS_CTE,
    "silver_products_versioned": SILVER_PRODUCTS_VERSIONED_CTE,
    "silver_orders": SILVER_ORDERS_CTE,
    "silver_order_items": SILVER_ORDER_ITEMS_CTE,
    "dim_customer": DIM_CUSTOMER_CTE,
    "dim_product": DIM_PRODUCT_CTE,
    "fact_orders": FACT_ORDERS_CTE,
    "fact_order_items": FACT_ORDER_ITEMS_CTE,
    "gold_daily_sales": GOLD_DAILY_SALES_CTE,
    "gold_customer_metrics": GOLD_CUSTOMER_METRICS_CTE,
    "gold_product_performance": GOLD_PRODUCT_PERFORMANCE_CTE,
}


def _ordered(steps: list[str]) -> list[str]:
    seen: list[str] = []

    def visit(step: str) -> None:
        for dep in _NEEDS.get(step, []):
            visit(dep)
        if step not in seen:
            seen.append(step)

    for step in steps:
        visit(step)
    return seen


def with_steps(steps: list[str], body: str) -> str:
    """A statement running ``body`` over the named shared steps."""
    return "WITH " + ",\n".join(_CTES[s] for s in _ordered(steps)) + "\n" + body


def _bronze_sql(entity: str) -> str:
    cols = ", ".join(FEEDS[entity].names)
    return with_steps(
        [f"bronze_{entity}"],
        f"SELECT {cols}, _rescued_data, _source_file, NULL::TIMESTAMP AS _ingested_at "
        f"FROM bronze_{entity}",
    )


BRONZE_CUSTOMERS_SQL = _bronze_sql("customers")
BRONZE_PRODUCTS_SQL = _bronze_sql("products")
BRONZE_ORDERS_SQL = _bronze_sql("orders")
BRONZE_ORDER_ITEMS_SQL = _bronze_sql("order_items")

PRODUCTS_STANDARDIZED_SQL = with_steps(
    ["std_products"],
    "SELECT product_id, product_name, category, subcategory, unit_price, active, created_at, "
    "updated_at, _rescued_data, _source_file, NULL::TIMESTAMP AS _ingested_at, _validation_error "
    "FROM std_products",
)

SILVER_CUSTOMERS_SQL = with_steps(
    ["silver_customers"],
    "SELECT *, NULL::TIMESTAMP AS _ingested_at FROM silver_customers",
)
SILVER_PRODUCTS_SQL = with_steps(
    ["silver_products"], "SELECT *, NULL::TIMESTAMP AS _ingested_at FROM silver_products"
)
SILVER_PRODUCTS_VERSIONED_SQL = with_steps(
    ["silver_products_versioned"],
    "SELECT *, NULL::TIMESTAMP AS _ingested_at FROM silver_products_versioned",
)
SILVER_ORDERS_SQL = with_steps(
    ["silver_orders"],
    "SELECT order_id, customer_id, order_timestamp, order_date, status, payment_method, "
    "order_total, _source_file, NULL::TIMESTAMP AS _ingested_at FROM silver_orders",
)
SILVER_ORDER_ITEMS_SQL = with_steps(
    ["silver_order_items"], "SELECT *, NULL::TIMESTAMP AS _ingested_at FROM silver_order_items"
)

QUARANTINE_CUSTOMERS_SQL = with_steps(
    ["std_customers"],
    "SELECT customer_id, first_name, last_name, email, city, state, region, created_at, "
    "updated_at, _validation_error, _rescued_data, _source_file, NULL::TIMESTAMP AS _ingested_at, "
    "NULL::TIMESTAMP AS _quarantined_at FROM std_customers WHERE _validation_error IS NOT NULL",
)
QUARANTINE_PRODUCTS_SQL = with_steps(
    ["std_products"],
    "SELECT product_id, product_name, category, subcategory, unit_price, active, created_at, "
    "updated_at, _validation_error, _rescued_data, _source_file, NULL::TIMESTAMP AS _ingested_at, "
    "NULL::TIMESTAMP AS _quarantined_at FROM std_products WHERE _validation_error IS NOT NULL",
)
QUARANTINE_ORDERS_SQL = with_steps(
    ["std_orders"],
    "SELECT order_id, customer_id, order_timestamp, order_date, status, payment_method, "
    "order_total, _validation_error, _rescued_data, _source_file, NULL::TIMESTAMP AS _ingested_at, "
    "NULL::TIMESTAMP AS _quarantined_at FROM std_orders WHERE _validation_error IS NOT NULL",
)

DIM_CUSTOMER_SQL = with_steps(["dim_customer"], "SELECT * FROM dim_customer")
DIM_PRODUCT_SQL = with_steps(["dim_product"], "SELECT * FROM dim_product")
DIM_PRODUCT_VERSIONED_SQL = with_steps(
    ["silver_products_versioned"],
    "SELECT product_id, product_name, category, unit_price, active, updated_at "
    "FROM silver_products_versioned QUALIFY ROW_NUMBER() OVER "
    "(PARTITION BY product_id ORDER BY updated_at DESC NULLS LAST) = 1",
)
FACT_ORDERS_SQL = with_steps(["fact_orders"], "SELECT * FROM fact_orders")
FACT_ORDER_ITEMS_SQL = with_steps(["fact_order_items"], "SELECT * FROM fact_order_items")
GOLD_DAILY_SALES_SQL = with_steps(["gold_daily_sales"], "SELECT * FROM gold_daily_sales")
GOLD_CUSTOMER_METRICS_SQL = with_steps(
    ["gold_customer_metrics"], "SELECT * FROM gold_customer_metrics"
)
GOLD_PRODUCT_PERFORMANCE_SQL = with_steps(
    ["gold_product_performance"], "SELECT * FROM gold_product_performance"
)
REPORT_DAILY_SALES_SQL = with_steps(
    ["gold_daily_sales"], "SELECT * FROM gold_daily_sales ORDER BY order_date DESC NULLS LAST"
)
REPORT_PRODUCTS_SQL = with_steps(
    ["gold_product_performance"],
    "SELECT product_name, category, units_sold, revenue FROM gold_product_performance "
    "ORDER BY revenue DESC",
)
REPORT_CUSTOMERS_SQL = with_steps(
    ["gold_customer_metrics"],
    "SELECT customer_id, full_name, order_count, lifetime_value FROM gold_customer_metrics "
    "ORDER BY lifetime_value DESC",
)


# --- breakdowns, rankings, history --------------------------------------------

DAILY_SALES_BY_REGION_SQL = with_steps(
    ["fact_orders"],
    "SELECT order_date, customer_region, CAST(count(DISTINCT order_id) AS BIGINT) AS order_count, "
    "CAST(count(DISTINCT customer_id) AS BIGINT) AS customer_count, "
    "CAST(sum(order_total) AS DECIMAL(38,2)) AS revenue "
    "FROM fact_orders WHERE status <> 'CANCELLED' GROUP BY order_date, customer_region",
)

CATEGORY_DAILY_REVENUE_SQL = with_steps(
    ["fact_order_items"],
    "SELECT order_date, category, CAST(sum(quantity) AS BIGINT) AS units_sold, "
    "CAST(count(DISTINCT order_id) AS BIGINT) AS order_count, "
    "CAST(sum(line_total) AS DECIMAL(38,2)) AS revenue "
    "FROM fact_order_items WHERE status <> 'CANCELLED' GROUP BY order_date, category",
)

TOP_PRODUCTS_PER_CATEGORY_SQL = with_steps(
    ["gold_product_performance"],
    "SELECT category, CAST(rank AS INTEGER) AS rank, product_id, product_name, revenue FROM ("
    "SELECT *, ROW_NUMBER() OVER (PARTITION BY category ORDER BY revenue DESC, product_id) AS rank "
    "FROM gold_product_performance) WHERE rank <= 3",
)

CUSTOMER_HISTORY_SCD2_SQL = with_steps(
    ["silver_customers"],
    "SELECT customer_id, concat_ws(' ', first_name, last_name) AS full_name, email, city, state, region, "
    "updated_at AS valid_from, "
    "lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS valid_to, "
    "lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) IS NULL AS is_current "
    "FROM silver_customers WHERE updated_at IS NOT NULL",
)

PRODUCT_PRICE_CHANGES_SQL = with_steps(
    ["silver_products_versioned"],
    "SELECT product_id, changed_at, old_price, new_price FROM ("
    "SELECT product_id, updated_at AS changed_at, "
    "lag(unit_price) OVER w AS old_price, unit_price AS new_price, "
    "ROW_NUMBER() OVER w AS n "
    "FROM silver_products_versioned WHERE updated_at IS NOT NULL "
    "WINDOW w AS (PARTITION BY product_id ORDER BY updated_at)) "
    "WHERE n > 1 AND old_price IS DISTINCT FROM new_price",
)


def _daily_sales_until(cutoff: str | None) -> str:
    """Daily sales over landing rows landed at or before ``cutoff`` (all if None)."""
    body = with_steps(["gold_daily_sales"], "SELECT * FROM gold_daily_sales")
    if cutoff is None:
        return body
    for e in FEEDS:
        body = body.replace(
            f"FROM landing_{e} WHERE",
            f"FROM (SELECT * FROM landing_{e} WHERE landed_at <= TIMESTAMPTZ '{cutoff}') WHERE",
        )
    return body


LATE_DATA_RESTATEMENT_SQL = (
    "WITH b AS (" + _daily_sales_until("2026-07-01 00:00:00+00") + "), "
    "a AS (" + _daily_sales_until(None) + ") "
    "SELECT CASE WHEN b.order_count IS NOT NULL THEN b.order_date ELSE a.order_date END AS order_date, "
    "b.order_count AS order_count_before, a.order_count AS order_count_after, "
    "b.revenue AS revenue_before, a.revenue AS revenue_after "
    "FROM b FULL OUTER JOIN a ON b.order_date IS NOT DISTINCT FROM a.order_date "
    "WHERE b.order_count IS NULL OR a.order_count IS NULL "
    "OR b.order_count <> a.order_count OR b.customer_count <> a.customer_count "
    "OR b.revenue <> a.revenue OR b.average_order_value <> a.average_order_value"
)


# --- feed and layer audits ---------------------------------------------------

def _each_feed(template: str) -> str:
    return " UNION ALL ".join(template.format(e=e) for e in FEEDS)


MALFORMED_LANDING_LINES_SQL = _each_feed(
    "SELECT '{e}' AS entity, file_path, line_no, landed_at, raw_line FROM landing_{e} "
    "WHERE NOT regexp_matches(raw_line, '^\\s*$') AND NOT (coalesce(json_valid(raw_line), false) "
    "AND json_type(CASE WHEN json_valid(raw_line) THEN raw_line ELSE '0' END) = 'OBJECT')"
)

SOURCE_FILE_AUDIT_SQL = "WITH " + ",\n".join(_CTES[f"bronze_{e}"] for e in FEEDS) + "\n" + _each_feed(
    "SELECT '{e}' AS entity, l.file_path, max(l.landed_at) AS landed_at, "
    "CAST(count(*) AS BIGINT) AS line_count, "
    "CAST(count(*) FILTER (WHERE regexp_matches(l.raw_line, '^\\s*$')) AS BIGINT) AS blank_lines, "
    "CAST(count(*) FILTER (WHERE b.line_no IS NOT NULL AND NOT b.is_obj) AS BIGINT) AS malformed_lines, "
    "CAST(count(*) FILTER (WHERE b.is_obj AND len(b.rescued_keys) > 0) AS BIGINT) AS rescued_records "
    "FROM landing_{e} l LEFT JOIN bronze_{e} b ON l.file_path = b.file_path AND l.line_no = b.line_no "
    "GROUP BY l.file_path"
)

RESCUED_FIELD_PROFILE_SQL = "WITH " + ",\n".join(_CTES[f"bronze_{e}"] for e in FEEDS) + "\n" + " UNION ALL ".join(
    f"SELECT '{e}' AS entity, field, CASE WHEN field IN ({', '.join(repr(n) for n in f.names)}) "
    f"THEN 'ill_typed' ELSE 'undeclared' END AS kind, CAST(count(*) AS BIGINT) AS record_count "
    f"FROM (SELECT unnest(rescued_keys) AS field FROM bronze_{e} WHERE is_obj) GROUP BY field"
    for e, f in FEEDS.items()
)

ACTIVE_FLAG_VALUES_SQL = (
    "SELECT raw_value, CASE WHEN lower(trim(raw_value)) IN ('true','1','yes','y','active') THEN true "
    "WHEN lower(trim(raw_value)) IN ('false','0','no','n','inactive') THEN false END AS normalized, "
    "CAST(count(*) AS BIGINT) AS line_count FROM ("
    "SELECT CASE json_type(j, '$.active') WHEN 'VARCHAR' THEN json_extract_string(j, '$.active') "
    "WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.active')::VARCHAR END AS raw_value "
    "FROM (SELECT raw_line AS j FROM landing_products WHERE coalesce(json_valid(raw_line), false) "
    "AND json_type(CASE WHEN json_valid(raw_line) THEN raw_line ELSE '0' END) = 'OBJECT')) "
    "GROUP BY raw_value"
)

DUPLICATE_KEY_GROUPS_SQL = "WITH " + ",\n".join(_CTES[f"bronze_{e}"] for e in FEEDS) + "\n" + " UNION ALL ".join(
    f"SELECT '{e}' AS entity, '{f.key}' AS key_column, CAST(count(*) AS BIGINT) AS duplicate_groups, "
    f"CAST(coalesce(sum(n), 0) AS BIGINT) AS duplicate_rows FROM ("
    f"SELECT {f.key}, count(*) AS n FROM bronze_{e} WHERE {f.key} IS NOT NULL GROUP BY {f.key} HAVING count(*) > 1)"
    for e, f in FEEDS.items()
)

ORDER_VALIDITY_SQL = with_steps(
    ["bronze_orders"],
    "SELECT order_id, customer_id, status, order_total, coalesce(order_id IS NOT NULL "
    "AND customer_id IS NOT NULL AND upper(status) IN ('PROCESSING','SHIPPED','DELIVERED','CANCELLED') "
    "AND order_total IS NOT NULL AND order_total >= 0, false) AS is_valid FROM bronze_orders",
)

LINE_TOTAL_CHECK_SQL = with_steps(
    ["bronze_order_items"],
    "SELECT order_item_id, quantity, unit_price, line_total, computed_line_total, "
    f"computed_line_total = {_money('line_total')} AS matches FROM ("
    "SELECT *, CASE WHEN quantity > 0 AND unit_price >= 0 "
    "THEN TRY_CAST(CAST(quantity AS DECIMAL(10,0)) * price AS DECIMAL(18,2)) END AS computed_line_total FROM ("
    "SELECT *, TRY_CAST(TRY_CAST(unit_price AS VARCHAR) AS DECIMAL(27,10)) AS price FROM bronze_order_items))",
)

DUPLICATE_ORDER_EVENTS_SQL = with_steps(
    ["bronze_orders"],
    "SELECT order_id, CAST(count(*) AS BIGINT) AS record_count, "
    "CAST(count(DISTINCT _source_file) AS BIGINT) AS file_count, "
    "CAST(count(DISTINCT status) AS BIGINT) AS status_count, "
    "min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at FROM ("
    "SELECT trim(order_id) AS order_id, _source_file, upper(trim(status)) AS status, landed_at "
    "FROM bronze_orders) WHERE order_id IS NOT NULL AND length(order_id) > 0 "
    "GROUP BY order_id HAVING count(*) > 1",
)

ORDER_STATUS_CONFLICTS_SQL = with_steps(
    ["std_orders"],
    "SELECT order_id, arg_min(status, (landed_at, file_path, line_no)) AS kept_status, "
    "arg_max(status, (landed_at, file_path, line_no)) AS latest_status, "
    "CAST(count(*) AS BIGINT) AS record_count, CAST(count(DISTINCT status) AS BIGINT) AS status_count "
    "FROM std_orders WHERE _validation_error IS NULL GROUP BY order_id HAVING count(DISTINCT status) > 1",
)

LATE_ARRIVALS_SQL = with_steps(
    ["silver_orders"],
    "SELECT order_id, order_date, landed_at AT TIME ZONE 'UTC' AS landed_at, "
    "CAST(CAST(landed_at AT TIME ZONE 'UTC' AS DATE) - order_date AS INTEGER) AS days_late "
    "FROM silver_orders WHERE order_date IS NOT NULL "
    "AND CAST(landed_at AT TIME ZONE 'UTC' AS DATE) - order_date > 2",
)

QUARANTINE_SUMMARY_SQL = with_steps(
    ["std_customers", "std_products", "std_orders"],
    " UNION ALL ".join(
        f"SELECT '{e}' AS entity, _validation_error AS validation_error, CAST(count(*) AS BIGINT) AS record_count, "
        f"CAST(count(DISTINCT _source_file) AS BIGINT) AS file_count FROM std_{e} "
        f"WHERE _validation_error IS NOT NULL GROUP BY _validation_error"
        for e in ("customers", "products", "orders")
    ),
)

DANGLING_REFERENCES_SQL = with_steps(
    ["silver_orders", "silver_order_items", "dim_customer", "dim_product"],
    "SELECT 'order_customer' AS relation, o.order_id AS child_id, o.customer_id AS missing_key "
    "FROM silver_orders o WHERE NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.customer_id = o.customer_id) "
    "UNION ALL SELECT 'item_order', i.order_item_id, i.order_id FROM silver_order_items i "
    "WHERE NOT EXISTS (SELECT 1 FROM silver_orders o WHERE o.order_id = i.order_id) "
    "UNION ALL SELECT 'item_product', i.order_item_id, i.product_id FROM silver_order_items i "
    "WHERE NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.product_id = i.product_id)",
)

ORDER_HEADER_LINE_RECONCILIATION_SQL = with_steps(
    ["silver_orders", "silver_order_items"],
    "SELECT o.order_id, o.order_total, CAST(coalesce(l.line_count, 0) AS BIGINT) AS line_count, "
    "l.lines_total, CAST(o.order_total - l.lines_total AS DECIMAL(38,2)) AS difference "
    "FROM silver_orders o LEFT JOIN (SELECT order_id, count(*) AS line_count, "
    "CAST(sum(line_total) AS DECIMAL(38,2)) AS lines_total FROM silver_order_items GROUP BY order_id) l "
    "ON o.order_id = l.order_id WHERE l.lines_total IS NULL OR o.order_total <> l.lines_total",
)


def _rule_rows(entity: str, rules: tuple[str, ...]) -> str:
    parts = []
    for i, rule in enumerate(rules):
        earlier = " OR ".join(f"_validation_error = '{r}'" for r in rules[:i]) or "false"
        parts.append(
            f"SELECT '{entity}' AS entity, '{rule}' AS rule, "
            f"CAST(count(*) FILTER (WHERE NOT coalesce({earlier}, false)) AS BIGINT) AS evaluated, "
            f"CAST(count(*) FILTER (WHERE _validation_error = '{rule}') AS BIGINT) AS failed FROM std_{entity}"
        )
    return " UNION ALL ".join(parts)


EXPECTATION_METRICS_SQL = with_steps(
    ["std_customers", "std_products", "std_orders"],
    " UNION ALL ".join(
        [
            _rule_rows("customers", ("missing_customer_id",)),
            _rule_rows(
                "products",
                ("missing_product_id", "missing_product_name", "missing_or_invalid_unit_price",
                 "negative_unit_price", "invalid_active_value"),
            ),
            "SELECT 'products', 'valid_product', CAST(count(*) AS BIGINT), "
            "CAST(count(*) FILTER (WHERE NOT coalesce(product_id IS NOT NULL AND trim(product_id) <> '' "
            "AND product_name IS NOT NULL AND trim(product_name) <> '' AND unit_price IS NOT NULL "
            "AND unit_price >= 0, false)) AS BIGINT) FROM std_products WHERE _validation_error IS NULL",
            _rule_rows(
                "orders",
                ("missing_order_id", "missing_customer_id", "invalid_status",
                 "missing_or_invalid_order_total", "negative_order_total"),
            ),
        ]
    ),
)

LAYER_ROW_BALANCE_SQL = with_steps(
    ["std_customers", "std_products", "std_orders", "std_order_items", "silver_customers",
     "silver_products", "silver_orders", "silver_order_items"],
    " UNION ALL ".join(
        f"SELECT '{e}' AS entity, l.n AS landing_lines, l.blank AS blank_lines, s.n AS bronze_rows, "
        f"s.rejected AS rejected_rows, s.n - s.rejected AS valid_rows, v.n AS silver_rows, "
        f"s.n - s.rejected - v.n AS duplicates_dropped FROM "
        f"(SELECT CAST(count(*) AS BIGINT) AS n, CAST(count(*) FILTER (WHERE regexp_matches(raw_line, '^\\s*$')) AS BIGINT) AS blank FROM landing_{e}) l, "
        f"(SELECT CAST(count(*) AS BIGINT) AS n, CAST(count(*) FILTER (WHERE {rej}) AS BIGINT) AS rejected FROM std_{e}) s, "
        f"(SELECT CAST(count(*) AS BIGINT) AS n FROM silver_{e}) v"
        for e, rej in (
            ("customers", "_validation_error IS NOT NULL"),
            ("products", "_validation_error IS NOT NULL"),
            ("orders", "_validation_error IS NOT NULL"),
            ("order_items", "_dropped"),
        )
    ),
)

SCAN_SECRET_PATTERNS_SQL = (
    "SELECT file_path, label FROM ("
    "SELECT file_path, unnest(list_filter(["
    "CASE WHEN regexp_matches(file_path, '/subscriptions/[0-9a-fA-F-]{20,}') "
    "OR regexp_matches(content, '/subscriptions/[0-9a-fA-F-]{20,}') THEN 'subscription_resource_id' END, "
    "CASE WHEN regexp_matches(file_path, '\\bdapi[a-zA-Z0-9]{20,}\\b') "
    "OR regexp_matches(content, '\\bdapi[a-zA-Z0-9]{20,}\\b') THEN 'access_token' END, "
    "CASE WHEN regexp_matches(file_path, '(?:\\?|&)sig=[^\\s''\"]+', 'i') "
    "OR regexp_matches(content, '(?:\\?|&)sig=[^\\s''\"]+', 'i') THEN 'signed_url_signature' END, "
    "CASE WHEN regexp_matches(file_path, 'AZURE_CLIENT_SECRET\\s*=\\s*[^<\\s][^\\s]*', 'i') "
    "OR regexp_matches(content, 'AZURE_CLIENT_SECRET\\s*=\\s*[^<\\s][^\\s]*', 'i') THEN 'client_secret_assignment' END"
    "], lambda x: x IS NOT NULL)) AS label FROM repo_files WHERE content IS NOT NULL "
    "AND file_path NOT IN ('.env.example', 'scripts/check_repository_safety.py', 'docs/deployment.md', 'SECURITY.md'))"
)

LAND_JSON_BATCHES_SQL = _each_feed(
    "SELECT '{e}' AS entity, file_path, max(landed_at) AS landed_at, CAST(count(*) AS BIGINT) AS line_count, "
    "CAST(sum(strlen(raw_line) + 1) AS BIGINT) AS bytes FROM landing_{e} GROUP BY file_path"
)

# Row counts of the 18 stored tables, as a refresh over all landing data leaves them.
_COUNTED = [f"bronze_{e}" for e in FEEDS] + [
    "silver_customers", "silver_products", "silver_orders", "silver_order_items",
    "std_customers", "std_products", "std_orders", "dim_customer", "dim_product", "fact_orders",
    "fact_order_items", "gold_daily_sales", "gold_customer_metrics", "gold_product_performance",
]
_TABLE_COUNTS = " UNION ALL ".join(
    [f"SELECT 'bronze_{e}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM bronze_{e}" for e in FEEDS]
    + [f"SELECT '{t}', CAST(count(*) AS BIGINT) FROM {t}" for t in (
        "silver_customers", "silver_products", "silver_orders", "silver_order_items")]
    + [f"SELECT 'quarantine_{e}', CAST(count(*) AS BIGINT) FROM std_{e} WHERE _validation_error IS NOT NULL"
       for e in ("customers", "products", "orders")]
    + [f"SELECT '{t}', CAST(count(*) AS BIGINT) FROM {t}" for t in (
        "dim_customer", "dim_product", "fact_orders", "fact_order_items", "gold_daily_sales",
        "gold_customer_metrics", "gold_product_performance")]
)
LAKEHOUSE_ROW_COUNTS_SQL = with_steps(_COUNTED, _TABLE_COUNTS)

_NON_EMPTY = ("silver_customers", "silver_products", "silver_orders", "silver_order_items", "gold_daily_sales")
CHECK_NON_EMPTY_SQL = with_steps(
    _COUNTED,
    f"SELECT table_name, row_count, row_count > 0 AS passed FROM ({_TABLE_COUNTS}) "
    f"WHERE table_name IN ({', '.join(repr(t) for t in _NON_EMPTY)})",
)
CHECK_QUARANTINE_COUNT_SQL = with_steps(
    _COUNTED,
    f"SELECT table_name, row_count, CAST(1 AS BIGINT) AS minimum, row_count >= 1 AS passed "
    f"FROM ({_TABLE_COUNTS}) WHERE table_name IN ('quarantine_orders', 'quarantine_customers')",
)
CHECK_UNIQUE_KEY_SQL = with_steps(
    ["silver_orders"],
    "SELECT 'silver_orders' AS table_name, 'order_id' AS key_columns, "
    "CAST(count(*) AS BIGINT) AS duplicate_groups, count(*) = 0 AS passed FROM ("
    "SELECT order_id FROM silver_orders GROUP BY order_id HAVING count(*) > 1)",
)
CHECK_REQUIRED_TABLES_SQL = with_steps(
    _COUNTED, f"SELECT table_name, true AS present FROM ({_TABLE_COUNTS})"
)
VALIDATE_LAKEHOUSE_SQL = with_steps(
    _COUNTED,
    f"SELECT 'table_exists' AS \"check\", table_name, CAST(1 AS BIGINT) AS observed, true AS passed "
    f"FROM ({_TABLE_COUNTS}) "
    f"UNION ALL SELECT 'non_empty', table_name, row_count, row_count > 0 FROM ({_TABLE_COUNTS}) "
    f"WHERE table_name IN ({', '.join(repr(t) for t in _NON_EMPTY)}) "
    f"UNION ALL SELECT 'quarantine_min_rows', table_name, row_count, row_count >= 1 FROM ({_TABLE_COUNTS}) "
    f"WHERE table_name IN ('quarantine_orders', 'quarantine_customers') "
    f"UNION ALL SELECT 'unique_key', 'silver_orders', CAST(count(*) AS BIGINT), count(*) = 0 FROM ("
    f"SELECT order_id FROM silver_orders GROUP BY order_id HAVING count(*) > 1)",
)

PAYMENT_METHOD_MIX_SQL = with_steps(
    ["fact_orders"],
    "SELECT order_date, payment_method, order_count, revenue, "
    # In whole cents, so that halves round up exactly.
    "CASE WHEN total <> 0 THEN CAST(((20000 * cents + total) // (2 * total)) / 10000 AS DECIMAL(5,4)) END AS revenue_share "
    "FROM (SELECT *, CAST(revenue * 100 AS BIGINT) AS cents, "
    "CAST(sum(revenue) OVER (PARTITION BY order_date) * 100 AS BIGINT) AS total "
    "FROM (SELECT order_date, payment_method, CAST(count(*) AS BIGINT) AS order_count, "
    "CAST(sum(order_total) AS DECIMAL(38,2)) AS revenue FROM fact_orders WHERE status <> 'CANCELLED' "
    "GROUP BY order_date, payment_method))",
)

CUSTOMER_REGION_MOVES_SQL = with_steps(
    ["silver_customers"],
    "SELECT customer_id, moved_at, old_region, new_region FROM ("
    "SELECT customer_id, updated_at AS moved_at, lag(region) OVER w AS old_region, region AS new_region, "
    "ROW_NUMBER() OVER w AS n FROM silver_customers WHERE updated_at IS NOT NULL "
    "WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at)) "
    "WHERE n > 1 AND old_region IS DISTINCT FROM new_region",
)

FACT_ORDERS_AS_OF_SQL = with_steps(
    ["silver_orders", "silver_customers"],
    """SELECT o.order_id, o.customer_id, o.order_timestamp, o.status, o.order_total,
  CASE WHEN c.customer_id IS NOT NULL THEN concat_ws(' ', c.first_name, c.last_name) END AS customer_name,
  c.city AS customer_city, c.state AS customer_state, c.region AS customer_region, c.updated_at AS customer_valid_from
FROM silver_orders o ASOF LEFT JOIN (SELECT * FROM silver_customers WHERE updated_at IS NOT NULL) c
  ON o.customer_id = c.customer_id AND o.order_timestamp >= c.updated_at""",
)

PRODUCTS_BOUGHT_TOGETHER_SQL = with_steps(
    ["fact_order_items"],
    """, baskets AS (SELECT DISTINCT order_id, product_id FROM fact_order_items WHERE status <> 'CANCELLED'),
orders AS (SELECT product_id, COUNT(*) AS n FROM baskets GROUP BY 1)
SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS order_count,
  ANY_VALUE(x.n) AS orders_a, ANY_VALUE(y.n) AS orders_b,
  COUNT(*) * (SELECT COUNT(DISTINCT order_id) FROM baskets)::DOUBLE / (ANY_VALUE(x.n) * ANY_VALUE(y.n)) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN orders x ON x.product_id = a.product_id JOIN orders y ON y.product_id = b.product_id
GROUP BY 1, 2""",
)

SALES_DASHBOARD_SQL = with_steps(
    ["fact_order_items", "fact_orders"],
    """SELECT date_trunc('month', i.order_date)::DATE AS order_month, o.customer_region, i.category,
  GROUPING(date_trunc('month', i.order_date)::DATE) = 1 AS all_months, GROUPING(o.customer_region) = 1 AS all_regions,
  GROUPING(i.category) = 1 AS all_categories, COUNT(DISTINCT i.order_id) AS order_count,
  COUNT(DISTINCT i.customer_id) AS customer_count, SUM(i.quantity)::BIGINT AS units_sold,
  SUM(i.line_total)::DECIMAL(38,2) AS revenue
FROM fact_order_items i LEFT JOIN fact_orders o ON o.order_id = i.order_id WHERE i.status <> 'CANCELLED'
GROUP BY CUBE (date_trunc('month', i.order_date)::DATE, o.customer_region, i.category)""",
)

ORDER_LIFECYCLE_SQL = with_steps(
    ["std_orders"],
    """, valid AS (SELECT * FROM std_orders WHERE _validation_error IS NULL),
firsts AS (SELECT * FROM valid QUALIFY ROW_NUMBER() OVER (
  PARTITION BY order_id, status ORDER BY landed_at, file_path, line_no) = 1)
SELECT order_id,
  (SELECT v.order_date FROM valid v WHERE v.order_id = f.order_id ORDER BY landed_at, file_path, line_no LIMIT 1) AS order_date,
  LAST(status ORDER BY landed_at, file_path, line_no) AS current_status,
  MIN(landed_at) FILTER (status = 'PROCESSING') AS processing_at, MIN(landed_at) FILTER (status = 'SHIPPED') AS shipped_at,
  MIN(landed_at) FILTER (status = 'DELIVERED') AS delivered_at, MIN(landed_at) FILTER (status = 'CANCELLED') AS cancelled_at
FROM firsts f GROUP BY order_id""",
)

CUSTOMER_COHORTS_SQL = with_steps(
    ["fact_orders"],
    """, kept AS (SELECT customer_id, date_trunc('month', order_date)::DATE AS month, order_total
  FROM fact_orders WHERE status <> 'CANCELLED' AND order_date IS NOT NULL),
first AS (SELECT customer_id, MIN(month) AS cohort_month FROM kept GROUP BY 1)
SELECT f.cohort_month, date_diff('month', f.cohort_month, k.month)::INT AS months_since,
  (SELECT COUNT(*) FROM first g WHERE g.cohort_month = f.cohort_month) AS cohort_customers,
  COUNT(DISTINCT k.customer_id) AS active_customers, SUM(k.order_total)::DECIMAL(38,2) AS revenue
FROM kept k JOIN first f USING (customer_id) GROUP BY 1, 2""",
)

RECOVER_RESCUED_FIELDS_SQL = with_steps(
    ["std_orders"],
    """, kept AS (SELECT * FROM std_orders WHERE _validation_error IS NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY landed_at, file_path, line_no) = 1)
SELECT order_id, r ->> '$.channel' AS channel, r ->> '$.coupon_code' AS coupon_code,
  CASE WHEN json_type(r, '$.shipping') = 'OBJECT' THEN r ->> '$.shipping.city' END AS shipping_city,
  CASE WHEN json_type(r, '$.shipping') = 'OBJECT' THEN r ->> '$.shipping.zip' END AS shipping_zip
FROM (SELECT order_id, _rescued_data::JSON AS r FROM kept)""",
)

_RESCUED = "CASE WHEN json_valid(_rescued_data) THEN _rescued_data::JSON END"


def _sent_as_text(field: str) -> str:
    """A rescued JSON string that is a plain decimal number, as the money it stands for."""
    text = f"trim({_RESCUED} ->> '$.{field}', ' ')"
    number = f"CASE WHEN regexp_matches({text}, '^-?[0-9]+(\\.[0-9]+)?$') THEN TRY_CAST({text} AS DOUBLE) END"
    return f"CASE WHEN json_type({_RESCUED}, '$.{field}') = 'VARCHAR' THEN {_money(number)} END"


REPROCESS_QUARANTINE_SQL = with_steps(
    ["silver_orders", "silver_products"],
    f""", repaired AS (
  SELECT 'orders' AS entity, order_id AS record_id, {_sent_as_text("order_total")} AS amount,
    _source_file, landed_at, file_path, line_no
  FROM std_orders WHERE NOT {_blank("order_id")} AND NOT {_blank("customer_id")}
    AND status IN ('PROCESSING','SHIPPED','DELIVERED','CANCELLED')
    AND order_id NOT IN (SELECT order_id FROM silver_orders)
  UNION ALL
  SELECT 'products', product_id, {_sent_as_text("unit_price")}, _source_file, landed_at, file_path, line_no
  FROM std_products WHERE NOT {_blank("product_id")} AND NOT {_blank("product_name")} AND active IS NOT NULL
    AND product_id NOT IN (SELECT product_id FROM silver_products))
SELECT entity, record_id, CAST(amount AS DECIMAL(19,2)) AS amount, _source_file FROM repaired WHERE amount >= 0
QUALIFY ROW_NUMBER() OVER (PARTITION BY entity, record_id ORDER BY landed_at, file_path, line_no) = 1""",
)

PRODUCT_DISCOUNTS_SQL = with_steps(
    ["fact_order_items", "silver_products_versioned"],
    """, lines AS (SELECT i.*, o.order_timestamp FROM fact_order_items i LEFT JOIN silver_orders o USING (order_id)
  WHERE i.status <> 'CANCELLED'),
priced AS (SELECT l.*, p.unit_price AS list_price
  FROM lines l ASOF LEFT JOIN (SELECT * FROM silver_products_versioned WHERE updated_at IS NOT NULL) p
    ON l.product_id = p.product_id AND l.order_timestamp >= p.updated_at),
sums AS (SELECT product_id, CAST(date_trunc('month', order_date) AS DATE) AS order_month,
    CAST(sum(quantity) AS BIGINT) AS units_sold,
    CAST(coalesce(sum(quantity) FILTER (list_price IS NULL), 0) AS BIGINT) AS unpriced_units,
    CAST(coalesce(sum(quantity * list_price) FILTER (list_price IS NOT NULL), 0) AS DECIMAL(38,2)) AS list_value,
    CAST(coalesce(sum(quantity * sale_unit_price) FILTER (list_price IS NOT NULL), 0) AS DECIMAL(38,2)) AS sale_value
  FROM priced GROUP BY ALL)
SELECT *, CAST(list_value - sale_value AS DECIMAL(38,2)) AS discount FROM sums""",
)

ORDER_COMPLETION_SQL = with_steps(
    ["std_orders", "std_order_items"],
    """, orders AS (SELECT * FROM std_orders WHERE _validation_error IS NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY landed_at, file_path, line_no) = 1),
lines AS (SELECT * FROM std_order_items WHERE NOT _dropped
  QUALIFY ROW_NUMBER() OVER (PARTITION BY order_item_id ORDER BY landed_at, file_path, line_no) = 1),
times AS (SELECT order_id, landed_at AS time FROM orders UNION SELECT order_id, landed_at FROM lines),
states AS (SELECT o.order_id, t.time, min(least(o.landed_at, l.landed_at)) AS first_seen_at, count(*) AS line_count
  FROM orders o JOIN times t ON t.order_id = o.order_id AND t.time >= o.landed_at
  JOIN lines l ON l.order_id = o.order_id AND l.landed_at <= t.time
  GROUP BY o.order_id, t.time, o.order_total HAVING sum(l.line_total) = o.order_total)
SELECT order_id, first_seen_at, time AS completed_at, line_count FROM states
QUALIFY ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY time) = 1""",
)


def _changes_since(table: str, after: str, key: str, columns: str, cutoff: str) -> str:
    """Rows of a table that differ from the same table over landing rows landed by ``cutoff``."""
    before = after
    for e in FEEDS:
        before = before.replace(
            f"FROM landing_{e} WHERE",
            f"FROM (SELECT * FROM landing_{e} WHERE landed_at <= TIMESTAMPTZ '{cutoff}') WHERE",
        )
    names = ", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in columns.split())
    return (
        f"SELECT '{table}' AS table_name, a.{key} AS record_key, "
        f"CASE WHEN b.{key} IS NULL THEN 'insert' ELSE 'update' END AS change, "
        f"CASE WHEN b.{key} IS NOT NULL THEN concat_ws(',', {names}) END AS changed_columns "
        f"FROM ({after}) a LEFT JOIN ({before}) b ON a.{key} = b.{key} WHERE changed_columns IS DISTINCT FROM ''"
    )


CHANGE_FEED_SQL = " UNION ALL ".join(
    _changes_since(*table, "2026-07-01 00:00:00+00")
    for table in (
        ("dim_customer", DIM_CUSTOMER_SQL, "customer_id", "customer_id full_name email city state region created_at updated_at"),
        ("dim_product_versioned", DIM_PRODUCT_VERSIONED_SQL, "product_id", "product_id product_name category unit_price active updated_at"),
        ("fact_orders", FACT_ORDERS_SQL, "order_id", "order_id customer_id customer_name customer_region order_timestamp order_date "
         "status payment_method order_total"),
    )
)
