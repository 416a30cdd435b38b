"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each ``<QUERY>_SQL`` constant computes one job's result over the export tables
registered as views under their own names (``invoice_lines``,
``stock_levels``, ``po_lines``, ``stock_lots``), for the standard report date.
The tests run them on DuckDB and compare with the Spark jobs; they are plain
statements of the rules, written independently of the Spark plans.
"""

from __future__ import annotations

from stockwise.config import REPORT_DATE, ReportConfig
from stockwise.functions.dates import month_column

_CFG = ReportConfig(as_of=REPORT_DATE)
_WINDOW = _CFG.window
_HISTORY = _CFG.history

# White space trimmed from codes and brands: ASCII controls \t \n \v \f \r, the
# separators U+001C to U+001F, next line U+0085 and every Unicode separator.
_WS = r"[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]"


def _trim(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


def _key(c: str) -> str:
    return f"nullif(upper({_trim(c)}), '')"


def _clean(c: str) -> str:
    return f"nullif({_trim(c)}, '')"


def _brand(c: str) -> str:
    return f"(CASE WHEN lower({_clean(c)}) = 'nan' THEN NULL ELSE {_clean(c)} END)"


def _isnum(c: str) -> str:
    return f"coalesce(regexp_full_match({_trim(c)}, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?'), false)"


def _int(c: str) -> str:
    value = f"coalesce(try_cast(trunc(try_cast({_trim(c)} AS DOUBLE)) AS BIGINT), 0)"
    return f"(CASE WHEN {_isnum(c)} THEN {value} ELSE CAST(0 AS BIGINT) END)"


def _sdate(c: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({c}, '%d/%m/%Y') AS DATE) END)"
    )


def _ldate(c: str) -> str:
    yy = f"try_cast(regexp_extract({c}, '/([0-9]{{2}})$', 1) AS INTEGER)"
    year = f"CAST(CASE WHEN {yy} >= 69 THEN 1900 + {yy} ELSE 2000 + {yy} END AS VARCHAR)"
    text = f"regexp_extract({c}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/') || {year}"
    return (
        f"(CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{2}}') "
        f"THEN CAST(try_strptime({text}, '%d/%m/%Y') AS DATE) END)"
    )


def _comma_amount(c: str) -> str:
    t = _trim(c)
    return (
        f"(CASE WHEN coalesce(regexp_full_match({t}, '-?[0-9]+(,[0-9]{{1,2}})?'), false) "
        f"THEN CAST(replace({t}, ',', '.') AS DECIMAL(18,2)) ELSE CAST(0 AS DECIMAL(18,2)) END)"
    )


def _month_cols(months, src: str = "counted") -> str:
    return ",\n       ".join(
        f"CAST(coalesce(sum(qty) FILTER (WHERE month = DATE '{m.isoformat()}'), 0) AS BIGINT) AS {month_column(m)}"
        for m in months
    )


def _sum_cols(months) -> str:
    return " + ".join(month_column(m) for m in months)


def _pos_avg(months) -> str:
    pos = " + ".join(f"greatest({month_column(m)}, 0)" for m in months)
    cnt = " + ".join(f"(CASE WHEN {month_column(m)} > 0 THEN 1 ELSE 0 END)" for m in months)
    return f"(CASE WHEN ({cnt}) > 0 THEN CAST(trunc(({pos}) / ({cnt})) AS BIGINT) END)"


_OPEN = "('Pendente', 'Parcialm. Atend.')"

# Typed views of the four exports, the demand pivot and per-product summaries.
_BASE = f"""
sales AS (
  SELECT src_order, {_key('product_code')} AS product_code, {_brand('brand')} AS brand,
         {_int('qty')} AS qty, {_sdate('invoice_date')} AS invoice_date, {_comma_amount('amount')} AS amount,
         loaded_at
  FROM invoice_lines),
counted AS (
  SELECT product_code, CAST(date_trunc('month', invoice_date) AS DATE) AS month, qty, brand, amount
  FROM sales WHERE product_code IS NOT NULL AND invoice_date IS NOT NULL),
stock AS (
  SELECT src_order, {_key('product_code')} AS product_code, product_name, {_brand('brand')} AS brand,
         {_int('on_hand')} AS on_hand,
         coalesce(lower({_trim('inactive')}) IN ('1', 'inativo', 'sim'), false) AS inactive
  FROM stock_levels),
orders AS (
  SELECT src_order, {_key('product_code')} AS product_code, po_number, status,
         coalesce(status IN {_OPEN}, false) AS open,
         coalesce(contains(lower(in_transit), 'sim'), false) AS in_transit,
         {_int('ordered_qty')} AS ordered_qty
  FROM po_lines),
lots AS (
  SELECT src_order, {_key('product_code')} AS product_code, product_name, {_brand('brand')} AS brand,
         expiry, {_int('lot_qty')} AS lot_qty, {_ldate('last_purchase_date')} AS last_purchase_date,
         last_purchase_date AS purchase_text
  FROM stock_lots),
demand AS (
  SELECT product_code,
       {_month_cols(_WINDOW)}
  FROM counted GROUP BY product_code),
demand_m AS (
  SELECT *, CAST({_sum_cols(_WINDOW)} AS BIGINT) AS total_qty, {_pos_avg(_WINDOW)} AS active_month_avg
  FROM demand),
stock_rows AS (
  SELECT product_code, src_order AS stock_src_order, on_hand, inactive FROM stock WHERE product_code IS NOT NULL),
open_lines AS (
  SELECT product_code, src_order AS po_src_order, po_number, in_transit, ordered_qty
  FROM orders WHERE product_code IS NOT NULL AND open),
lot_sum AS (
  SELECT product_code,
         first(brand ORDER BY src_order) FILTER (WHERE brand IS NOT NULL) AS brand,
         first(expiry ORDER BY src_order) FILTER (WHERE {_clean('expiry')} IS NOT NULL) AS expiry,
         CAST(count(*) AS BIGINT) AS lot_count, CAST(sum(lot_qty) AS BIGINT) AS lot_qty,
         max(last_purchase_date) AS last_purchase_date
  FROM lots WHERE product_code IS NOT NULL GROUP BY product_code),
catalog AS (
  SELECT product_code, first(product_name ORDER BY priority, src_order) AS product_name
  FROM (SELECT product_code, product_name, 1 AS priority, src_order FROM lots WHERE product_code IS NOT NULL
        UNION ALL
        SELECT product_code, product_name, 2 AS priority, src_order FROM stock WHERE product_code IS NOT NULL)
  GROUP BY product_code),
sales_brands AS (
  SELECT DISTINCT product_code, brand FROM sales WHERE product_code IS NOT NULL AND brand IS NOT NULL),
stock_brands AS (
  SELECT DISTINCT product_code, brand FROM stock WHERE product_code IS NOT NULL AND brand IS NOT NULL),
universe AS (
  SELECT product_code FROM stock_rows UNION SELECT product_code FROM demand
  UNION SELECT product_code FROM open_lines UNION SELECT product_code FROM lot_sum),
order_universe AS (
  SELECT product_code FROM stock_rows UNION SELECT product_code FROM demand
  UNION SELECT product_code FROM open_lines)
"""


def _with(body: str, recursive: bool = False) -> str:
    head = "WITH RECURSIVE" if recursive else "WITH"
    return f"{head} {_BASE.strip()}\n{body.strip()}\n"


def _measures(src: str) -> str:
    """Balance, cover, buy and reorder over a relation with on_hand, incoming and total_qty."""
    ratio = "CAST(balance AS DOUBLE) / (CAST(total_qty AS DOUBLE) / 12.0)"
    return f"""
SELECT *,
       CASE WHEN CAST(total_qty AS DOUBLE) / 12.0 > 0 AND round_even({ratio}, 0) > 0
            THEN CAST(round_even({ratio}, 0) AS BIGINT) END AS cover_months,
       CAST(greatest(total_qty - balance, 0) AS BIGINT) AS reorder_qty
FROM (SELECT *, CAST(on_hand + incoming AS BIGINT) AS balance FROM {src})
"""


_MONTHS = ", ".join(month_column(m) for m in _WINDOW)
_REPORT_HEAD = (
    "product_code, product_name, brand, inactive, in_transit, lot_count, expiry, po_number, incoming, "
    "balance, cover_months, buy, reorder_qty, last_purchase_date"
)
_REPORT_COLS = f"{_REPORT_HEAD}, abc_qty, abc_value, abc_brand, {_MONTHS}, active_month_avg, total_qty, on_hand"
_FILLED_MONTHS = ", ".join(f"coalesce(d.{month_column(m)}, 0) AS {month_column(m)}" for m in _WINDOW)


def _classes(share: str = "share") -> str:
    def cut(a, b):
        return f"CASE WHEN {share} IS NULL THEN NULL WHEN {share} <= {a} THEN 'A' WHEN {share} <= {b} THEN 'B' ELSE 'C' END"

    return f"{cut(0.2, 0.75)} AS abc_qty, {cut(0.35, 0.75)} AS abc_value, {cut(0.1, 0.2)} AS abc_brand"


# Line-grain position rows with their month columns; shared by the report queries.
_POSITION = f"""
, pos_raw AS (
  SELECT u.product_code, c.product_name, coalesce(sb.brand, kb.brand) AS brand,
         coalesce(s.inactive, false) AS inactive, coalesce(o.in_transit, false) AS in_transit,
         l.lot_count, l.expiry, o.po_number,
         CAST(CASE WHEN coalesce(o.in_transit, false) THEN 1 ELSE 0 END AS BIGINT) AS incoming,
         l.last_purchase_date, coalesce(d.total_qty, 0) AS total_qty, coalesce(s.on_hand, 0) AS on_hand,
         coalesce(d.active_month_avg, NULL) AS active_month_avg, {_FILLED_MONTHS}
  FROM universe u
  LEFT JOIN stock_rows s ON s.product_code = u.product_code
  LEFT JOIN open_lines o ON o.product_code = u.product_code
  LEFT JOIN sales_brands sb ON sb.product_code = u.product_code
  LEFT JOIN stock_brands kb ON kb.product_code = u.product_code
  LEFT JOIN catalog c ON c.product_code = u.product_code
  LEFT JOIN lot_sum l ON l.product_code = u.product_code
  LEFT JOIN demand_m d ON d.product_code = u.product_code),
positions AS (
  SELECT *, coalesce(cover_months < 6, false) AS buy FROM ({_measures('pos_raw')})),
ranked AS (
  SELECT *, CASE WHEN sum(total_qty) OVER () <> 0 THEN
           CAST(sum(total_qty) OVER (ORDER BY total_qty DESC, product_code ASC NULLS FIRST,
                po_number ASC NULLS FIRST, in_transit ASC NULLS FIRST, brand ASC NULLS FIRST,
                on_hand ASC NULLS FIRST, inactive ASC NULLS FIRST
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
           / CAST(sum(total_qty) OVER () AS DOUBLE) END AS share
  FROM positions)
"""

# Product-grain rows (one per key) with their shares.
_GRAIN = f"""
, stock_agg AS (
  SELECT product_code, CAST(sum(on_hand) AS BIGINT) AS on_hand, bool_or(inactive) AS inactive
  FROM stock_rows GROUP BY product_code),
line_agg AS (
  SELECT product_code, CAST(count(*) FILTER (WHERE in_transit) AS BIGINT) AS incoming,
         CAST(sum(ordered_qty) AS BIGINT) AS ordered, bool_or(in_transit) AS in_transit,
         min(po_number) AS po_number, CAST(count(*) AS BIGINT) AS open_lines
  FROM open_lines GROUP BY product_code),
grain_raw AS (
  SELECT u.product_code, c.product_name,
         coalesce((SELECT min(brand) FROM sales_brands x WHERE x.product_code = u.product_code),
                  (SELECT min(brand) FROM stock_brands x WHERE x.product_code = u.product_code)) AS brand,
         coalesce(s.inactive, false) AS inactive, coalesce(o.in_transit, false) AS in_transit,
         l.lot_count, l.expiry, o.po_number, coalesce(o.incoming, 0) AS incoming,
         coalesce(o.ordered, 0) AS ordered, coalesce(o.open_lines, 0) AS open_lines,
         l.last_purchase_date, coalesce(d.total_qty, 0) AS total_qty, coalesce(s.on_hand, 0) AS on_hand,
         d.active_month_avg, {_FILLED_MONTHS}
  FROM universe u
  LEFT JOIN stock_agg s ON s.product_code = u.product_code
  LEFT JOIN line_agg o ON o.product_code = u.product_code
  LEFT JOIN catalog c ON c.product_code = u.product_code
  LEFT JOIN lot_sum l ON l.product_code = u.product_code
  LEFT JOIN demand_m d ON d.product_code = u.product_code),
grain AS (
  SELECT *, coalesce(cover_months < 6, false) AS buy FROM ({_measures('grain_raw')})),
grain_ranked AS (
  SELECT *, CASE WHEN sum(total_qty) OVER () <> 0 THEN
           CAST(sum(total_qty) OVER (ORDER BY total_qty DESC, product_code
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
           / CAST(sum(total_qty) OVER () AS DOUBLE) END AS share
  FROM grain)
"""


MONTHLY_DEMAND_SQL = _with(
    "SELECT product_code, month, CAST(sum(qty) AS BIGINT) AS qty FROM counted GROUP BY product_code, month"
)

DEMAND_PIVOT_SQL = _with(f"SELECT product_code, {_MONTHS} FROM demand")

WINDOW_TOTAL_SQL = _with("SELECT product_code, total_qty FROM demand_m")

MEAN_DEMAND_SQL = _with("SELECT product_code, CAST(total_qty AS DOUBLE) / 12.0 AS mean_demand FROM demand_m")

ACTIVE_MONTH_AVG_SQL = _with("SELECT product_code, active_month_avg FROM demand_m")

DEMAND_HISTORY_36_SQL = _with(
    f"""
SELECT k.product_code, CAST(m.month AS DATE) AS month, CAST(coalesce(sum(c.qty), 0) AS BIGINT) AS qty
FROM demand k
CROSS JOIN (SELECT unnest(generate_series(DATE '{_HISTORY[0]}', DATE '{_HISTORY[-1]}', INTERVAL 1 MONTH)) AS month) m
LEFT JOIN counted c ON c.product_code = k.product_code AND c.month = CAST(m.month AS DATE)
GROUP BY k.product_code, m.month
"""
)

BRAND_MONTHLY_DEMAND_SQL = _with(
    f"""
SELECT brand, month, CAST(sum(qty) AS BIGINT) AS qty FROM counted
WHERE month BETWEEN DATE '{_WINDOW[0]}' AND DATE '{_WINDOW[-1]}'
GROUP BY brand, month
"""
)

MONTH_LABEL_SQL = _with(
    """
SELECT DISTINCT CAST(date_trunc('month', invoice_date) AS DATE) AS month,
       strftime(date_trunc('month', invoice_date), '%B, %Y') AS label
FROM sales WHERE invoice_date IS NOT NULL
"""
)

LOT_SUMMARY_SQL = _with("SELECT product_code, brand, expiry, lot_count, lot_qty, last_purchase_date FROM lot_sum")

BRAND_PAIRS_SQL = _with(
    """
SELECT DISTINCT 'sales' AS source, product_code, brand FROM sales_brands
UNION ALL
SELECT DISTINCT 'stock' AS source, product_code, brand FROM stock_brands
"""
)

PRODUCT_CATALOG_SQL = _with("SELECT product_code, product_name FROM catalog")

UNION_SOURCES_SQL = _with(
    """
SELECT 'lots' AS source, CAST(1 AS BIGINT) AS priority, src_order, product_code, product_name
FROM lots WHERE product_code IS NOT NULL
UNION ALL
SELECT 'stock' AS source, CAST(2 AS BIGINT) AS priority, src_order, product_code, product_name
FROM stock WHERE product_code IS NOT NULL
"""
)

MULTI_BRAND_PRODUCTS_SQL = _with(
    """
SELECT product_code, CAST(count(*) AS BIGINT) AS brands, list_sort(list(brand)) AS brand_list
FROM sales_brands GROUP BY product_code HAVING count(*) >= 2
"""
)

STOCK_SNAPSHOT_SQL = _with(
    "SELECT src_order, product_code, on_hand, inactive FROM stock WHERE product_code IS NOT NULL"
)

OPEN_ORDER_LINES_SQL = _with(
    "SELECT src_order, product_code, po_number, status, in_transit FROM orders WHERE product_code IS NOT NULL AND open"
)

FILTER_OPEN_ORDERS_SQL = f"SELECT * FROM po_lines WHERE status IN {_OPEN}"

PREVIEW_ROWS_SQL = _with(
    """
SELECT src_order, product_code, in_transit FROM orders
WHERE open AND product_code IS NOT NULL ORDER BY src_order LIMIT 10
"""
)

VALUE_PROFILE_SQL = f"""
SELECT in_transit, CAST(count(*) AS BIGINT) AS lines, coalesce(contains(lower(in_transit), 'sim'), false) AS flag
FROM po_lines WHERE status IN {_OPEN} AND {_key('product_code')} IS NOT NULL
GROUP BY in_transit
"""

NORMALIZE_KEY_SQL = f"""
SELECT raw_code, {_key('raw_code')} AS product_code FROM (
  SELECT product_code AS raw_code FROM invoice_lines UNION SELECT product_code FROM stock_levels
  UNION SELECT product_code FROM po_lines UNION SELECT product_code FROM stock_lots)
WHERE raw_code IS NOT NULL
"""

CLEAN_TEXT_SQL = f"""
SELECT raw_brand, {_clean('raw_brand')} AS brand FROM (
  SELECT brand AS raw_brand FROM invoice_lines UNION SELECT brand FROM stock_levels)
WHERE raw_brand IS NOT NULL
"""

LENIENT_INT_SQL = f"""
SELECT raw_text, {_int('raw_text')} AS value FROM (
  SELECT qty AS raw_text FROM invoice_lines UNION SELECT on_hand FROM stock_levels
  UNION SELECT lot_qty FROM stock_lots)
"""

PARSE_DATE_SQL = f"""
SELECT 'sales' AS source, raw_text, {_sdate('raw_text')} AS parsed
FROM (SELECT DISTINCT invoice_date AS raw_text FROM invoice_lines)
UNION ALL
SELECT 'lots' AS source, raw_text, {_ldate('raw_text')} AS parsed
FROM (SELECT DISTINCT last_purchase_date AS raw_text FROM stock_lots)
"""

INACTIVE_FLAG_SQL = f"""
SELECT raw_text, coalesce(lower({_trim('raw_text')}) IN ('1', 'inativo', 'sim'), false) AS inactive
FROM (SELECT DISTINCT inactive AS raw_text FROM stock_levels)
"""

TRANSIT_FLAG_SQL = """
SELECT raw_text, coalesce(contains(lower(raw_text), 'sim'), false) AS in_transit
FROM (SELECT DISTINCT in_transit AS raw_text FROM po_lines)
"""


def _audit(table: str, num: str | None, date: str | None, ignore: tuple[str, ...]) -> str:
    bad_num = f"count(*) FILTER (WHERE NOT {_isnum(num)})" if num else "0"
    bad_date = f"count(*) FILTER (WHERE {date} IS NULL)" if date else "0"
    cols = {
        "invoice_lines": "invoice_no, customer_code, product_code, product_name, brand, qty, invoice_date, "
        "unit_price, amount",
        "stock_levels": "product_code, product_name, brand, warehouse, on_hand, inactive",
        "po_lines": "po_number, product_code, product_name, status, in_transit, ordered_qty, issued_date",
        "stock_lots": "product_code, product_name, brand, lot_code, expiry, lot_qty, warehouse, last_purchase_date",
    }[table]
    return f"""
SELECT '{table}' AS source, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE {_key('product_code')} IS NULL) AS BIGINT) AS null_keys,
       CAST({bad_num} AS BIGINT) AS bad_numbers, CAST({bad_date} AS BIGINT) AS bad_dates,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {table})) AS BIGINT) AS repeated
FROM {table}
"""


SOURCE_AUDIT_SQL = " UNION ALL ".join(
    [
        _audit("invoice_lines", "qty", _sdate("invoice_date"), ("src_order", "loaded_at")),
        _audit("stock_levels", "on_hand", None, ("src_order",)),
        _audit("po_lines", None, None, ("src_order",)),
        _audit("stock_lots", "lot_qty", _ldate("last_purchase_date"), ("src_order",)),
    ]
)

DUPLICATE_LINES_SQL = """
SELECT min(src_order) AS first_src_order, CAST(count(*) AS BIGINT) AS copies, invoice_no, product_code
FROM invoice_lines
GROUP BY invoice_no, customer_code, product_code, product_name, brand, qty, invoice_date, unit_price, amount
HAVING count(*) >= 2
"""

KEY_COLLISIONS_SQL = f"""
WITH raw AS (
  SELECT product_code FROM invoice_lines UNION ALL SELECT product_code FROM stock_levels
  UNION ALL SELECT product_code FROM po_lines UNION ALL SELECT product_code FROM stock_lots)
SELECT {_key('product_code')} AS product_code, CAST(count(DISTINCT product_code) AS BIGINT) AS spellings,
       CAST(count(*) AS BIGINT) AS rows
FROM raw WHERE {_key('product_code')} IS NOT NULL
GROUP BY {_key('product_code')} HAVING count(DISTINCT product_code) >= 2
"""

LATE_INVOICE_LINES_SQL = f"""
SELECT src_order, product_code, invoice_date, loaded_at, lag_days FROM (
  SELECT src_order, {_key('product_code')} AS product_code, {_sdate('invoice_date')} AS invoice_date, loaded_at,
         CAST(date_diff('day', {_sdate('invoice_date')}, CAST(timezone('UTC', loaded_at) AS DATE)) AS BIGINT)
           AS lag_days
  FROM invoice_lines)
WHERE invoice_date IS NOT NULL AND lag_days > 30
"""

SOURCE_COVERAGE_SQL = _with(
    """
, k AS (
  SELECT product_code, 1 AS s, 0 AS k, 0 AS o, 0 AS l FROM sales WHERE product_code IS NOT NULL
  UNION ALL SELECT product_code, 0, 1, 0, 0 FROM stock WHERE product_code IS NOT NULL
  UNION ALL SELECT product_code, 0, 0, 1, 0 FROM orders WHERE product_code IS NOT NULL
  UNION ALL SELECT product_code, 0, 0, 0, 1 FROM lots WHERE product_code IS NOT NULL)
SELECT product_code, max(s) = 1 AS in_sales, max(k) = 1 AS in_stock, max(o) = 1 AS in_orders,
       max(l) = 1 AS in_lots, CAST(max(s) + max(k) + max(o) + max(l) AS BIGINT) AS sources
FROM k GROUP BY product_code
"""
)

JOIN_STOCK_SALES_SQL = _with(
    """
SELECT coalesce(s.product_code, d.product_code) AS product_code, s.stock_src_order, s.on_hand, s.inactive,
       d.total_qty
FROM stock_rows s FULL OUTER JOIN demand_m d ON s.product_code = d.product_code
"""
)

_ORDER_JOIN = """
, oj AS (
  SELECT u.product_code, s.stock_src_order, o.po_src_order, o.po_number,
         coalesce(o.in_transit, false) AS in_transit, coalesce(s.on_hand, 0) AS on_hand,
         CAST(CASE WHEN coalesce(o.in_transit, false) THEN 1 ELSE 0 END AS BIGINT) AS incoming,
         coalesce(d.total_qty, 0) AS total_qty
  FROM order_universe u
  LEFT JOIN stock_rows s ON s.product_code = u.product_code
  LEFT JOIN open_lines o ON o.product_code = u.product_code
  LEFT JOIN demand_m d ON d.product_code = u.product_code)
"""

JOIN_OPEN_ORDERS_SQL = _with(
    _ORDER_JOIN + "SELECT product_code, stock_src_order, po_src_order, po_number, in_transit FROM oj"
)

FILL_MEASURES_SQL = _with(
    _ORDER_JOIN + "SELECT product_code, stock_src_order, po_src_order, on_hand, incoming, total_qty FROM oj"
)

_MEASURED = _ORDER_JOIN + f", om AS (SELECT *, coalesce(cover_months < 6, false) AS buy FROM ({_measures('oj')}))\n"

STOCK_BALANCE_SQL = _with(
    _MEASURED + "SELECT product_code, stock_src_order, po_src_order, on_hand, incoming, balance FROM om"
)

STOCK_COVER_SQL = _with(
    _MEASURED + "SELECT product_code, stock_src_order, po_src_order, total_qty, balance, cover_months FROM om"
)

BUY_SIGNAL_SQL = _with(_MEASURED + "SELECT product_code, stock_src_order, po_src_order, cover_months, buy FROM om")

REORDER_QUANTITY_SQL = _with(
    _MEASURED + "SELECT product_code, stock_src_order, po_src_order, total_qty, balance, reorder_qty FROM om"
)

JOIN_NAMES_SQL = _with(
    "SELECT u.product_code, c.product_name FROM universe u LEFT JOIN catalog c ON c.product_code = u.product_code"
)

JOIN_LOTS_SQL = _with(
    """
SELECT u.product_code, l.lot_count, l.expiry, l.last_purchase_date
FROM universe u LEFT JOIN lot_sum l ON l.product_code = u.product_code
"""
)

BACKFILL_LAST_PURCHASE_SQL = _with(
    """
SELECT u.product_code, l.last_purchase_date FROM universe u LEFT JOIN lot_sum l ON l.product_code = u.product_code
"""
)

RESOLVE_BRAND_SQL = _with(
    """
SELECT u.product_code, sb.brand AS sales_brand, kb.brand AS stock_brand, coalesce(sb.brand, kb.brand) AS brand
FROM universe u
LEFT JOIN sales_brands sb ON sb.product_code = u.product_code
LEFT JOIN stock_brands kb ON kb.product_code = u.product_code
"""
)

ATTACH_PURCHASE_DATES_SQL = _with(
    f"""
SELECT DISTINCT u.product_code, x.purchase_date
FROM universe u
LEFT JOIN (SELECT DISTINCT product_code, {_sdate('purchase_text')} AS purchase_date FROM lots
           WHERE product_code IS NOT NULL) x ON x.product_code = u.product_code
"""
)

PRODUCT_POSITION_SQL = _with(
    _POSITION
    + "SELECT product_code, product_name, brand, inactive, in_transit, lot_count, expiry, po_number, incoming, "
    "balance, cover_months, buy, reorder_qty, last_purchase_date, total_qty, on_hand FROM positions"
)

REPLENISHMENT_REPORT_SQL = _with(_POSITION + f"SELECT {_REPORT_COLS} FROM (SELECT *, {_classes()} FROM ranked)")

WRITE_REPORT_SQL = _with(
    _POSITION + f"SELECT '{REPORT_DATE.isoformat()}' AS run_id, {_REPORT_COLS} FROM (SELECT *, {_classes()} FROM ranked)"
)

CUMULATIVE_SHARE_SQL = _with(
    _POSITION + "SELECT product_code, po_number, in_transit, brand, on_hand, inactive, total_qty, share FROM ranked"
)

ABC_CURVE_SQL = _with(
    _POSITION
    + "SELECT product_code, po_number, in_transit, brand, on_hand, inactive, total_qty, abc_qty, abc_value, "
    f"abc_brand FROM (SELECT *, {_classes()} FROM ranked)"
)

ABC_CLASS_SQL = _with(
    _POSITION
    + """
SELECT share,
  CASE WHEN share <= 0.2 THEN 'A' WHEN share <= 0.75 THEN 'B' ELSE 'C' END AS geral,
  CASE WHEN share <= 0.35 THEN 'A' WHEN share <= 0.75 THEN 'B' ELSE 'C' END AS marca_valor,
  CASE WHEN share <= 0.1 THEN 'A' WHEN share <= 0.2 THEN 'B' ELSE 'C' END AS marca,
  CASE WHEN share <= 0 THEN 'A' WHEN share <= 1 THEN 'B' ELSE 'C' END AS other
FROM (SELECT DISTINCT share FROM ranked WHERE share IS NOT NULL)
"""
)

GRAND_TOTAL_SQL = _with(_POSITION + "SELECT CAST(coalesce(sum(total_qty), 0) AS BIGINT) AS grand_total FROM positions")

SORT_BY_DEMAND_SQL = _with(
    _POSITION
    + """
SELECT CAST(row_number() OVER (ORDER BY total_qty DESC, product_code ASC NULLS FIRST, po_number ASC NULLS FIRST,
         in_transit ASC NULLS FIRST, brand ASC NULLS FIRST, on_hand ASC NULLS FIRST, inactive ASC NULLS FIRST)
         AS BIGINT) AS position,
       product_code, po_number, in_transit, brand, on_hand, inactive, total_qty
FROM positions
"""
)

PRODUCT_GRAIN_REPORT_SQL = _with(_GRAIN + f"SELECT {_REPORT_COLS} FROM (SELECT *, {_classes()} FROM grain_ranked)")

UPSERT_PRODUCT_POSITION_SQL = PRODUCT_GRAIN_REPORT_SQL

APPROX_ABC_CURVE_SQL = _with(
    _GRAIN
    + """
SELECT product_code, share,
       CASE WHEN share IS NULL THEN NULL WHEN share <= 0.2 THEN 'A' WHEN share <= 0.75 THEN 'B' ELSE 'C' END AS abc_qty
FROM grain_ranked
"""
)

STOCKOUT_BUY_LIST_SQL = _with(
    _GRAIN
    + """
SELECT product_code, balance, total_qty, cover_months, reorder_qty,
       (NOT buy) AND total_qty > 0 AND cover_months IS NULL AS stockout
FROM grain WHERE buy OR (total_qty > 0 AND cover_months IS NULL)
"""
)

DEAD_STOCK_SQL = _with(
    _GRAIN
    + f"""
SELECT g.product_code, g.product_name, g.on_hand, g.total_qty,
       (SELECT max(month) FROM counted c WHERE c.product_code = g.product_code
          AND c.month <= DATE '{_WINDOW[-1]}') AS last_sale_month
FROM grain g WHERE g.on_hand > 0 AND g.total_qty <= 0
"""
)

INACTIVE_WITH_DEMAND_SQL = _with(
    _GRAIN
    + """
SELECT product_code, total_qty, open_lines, on_hand FROM grain
WHERE inactive AND (total_qty > 0 OR open_lines > 0)
"""
)

INCOMING_BY_ORDER_QTY_SQL = _with(
    _GRAIN
    + f"""
, g2 AS (SELECT *, coalesce(cover_months < 6, false) AS buy
         FROM ({_measures('(SELECT * EXCLUDE (incoming), ordered AS incoming FROM grain_raw)')}))
SELECT product_code, incoming, balance, cover_months, buy, reorder_qty FROM g2
"""
)

ABC_BY_BRAND_SQL = _with(
    _GRAIN
    + """
, b AS (
  SELECT product_code, brand, total_qty,
         CASE WHEN sum(total_qty) OVER (PARTITION BY brand) <> 0 THEN
           CAST(sum(total_qty) OVER (PARTITION BY brand ORDER BY total_qty DESC, product_code
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
           / CAST(sum(total_qty) OVER (PARTITION BY brand) AS DOUBLE) END AS share
  FROM grain)
SELECT product_code, brand, total_qty, share,
       CASE WHEN share IS NULL THEN NULL WHEN share <= 0.1 THEN 'A' WHEN share <= 0.2 THEN 'B' ELSE 'C' END
         AS abc_brand
FROM b
"""
)

ABC_BY_REVENUE_SQL = _with(
    f"""
, r AS (
  SELECT d.product_code,
         CAST(coalesce((SELECT sum(amount) FROM counted c WHERE c.product_code = d.product_code
                 AND c.month BETWEEN DATE '{_WINDOW[0]}' AND DATE '{_WINDOW[-1]}'), 0) AS DECIMAL(18,2)) AS revenue
  FROM demand d),
s AS (
  SELECT product_code, revenue,
         CASE WHEN sum(revenue) OVER () <> 0 THEN
           CAST(sum(revenue) OVER (ORDER BY revenue DESC, product_code
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
           / CAST(sum(revenue) OVER () AS DOUBLE) END AS share
  FROM r)
SELECT product_code, revenue, share,
       CASE WHEN share IS NULL THEN NULL WHEN share <= 0.35 THEN 'A' WHEN share <= 0.75 THEN 'B' ELSE 'C' END
         AS abc_value
FROM s
"""
)

ABC_36_MONTHS_SQL = _with(
    f"""
, t36 AS (
  SELECT u.product_code,
         CAST(coalesce((SELECT sum(qty) FROM counted c WHERE c.product_code = u.product_code
                 AND c.month BETWEEN DATE '{_HISTORY[0]}' AND DATE '{_HISTORY[-1]}'), 0) AS BIGINT) AS total_36
  FROM universe u),
s AS (
  SELECT product_code, total_36,
         CASE WHEN sum(total_36) OVER () <> 0 THEN
           CAST(sum(total_36) OVER (ORDER BY total_36 DESC, product_code
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
           / CAST(sum(total_36) OVER () AS DOUBLE) END AS share
  FROM t36)
SELECT product_code, total_36, share,
       CASE WHEN share IS NULL THEN NULL WHEN share <= 0.2 THEN 'A' WHEN share <= 0.75 THEN 'B' ELSE 'C' END
         AS abc_qty
FROM s
"""
)

BUY_LIST_SQL = _with(
    """
, j AS (
  SELECT coalesce(s.product_code, d.product_code) AS product_code, s.stock_src_order,
         coalesce(s.on_hand, 0) AS on_hand, coalesce(d.total_qty, 0) AS total_qty, 0 AS incoming
  FROM stock_rows s FULL OUTER JOIN demand_m d ON s.product_code = d.product_code)
SELECT product_code, stock_src_order, on_hand, total_qty, cover_months, reorder_qty
FROM ("""
    + _measures("j")
    + """) WHERE coalesce(cover_months < 6, false)
"""
)

MONTHLY_DEMAND_STREAM_SQL = MONTHLY_DEMAND_SQL

SALES_AUDIT_STREAM_SQL = f"""
SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS load_date, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE {_key('product_code')} IS NULL) AS BIGINT) AS null_keys,
       CAST(count(*) FILTER (WHERE NOT {_isnum('qty')}) AS BIGINT) AS bad_numbers,
       CAST(count(*) FILTER (WHERE {_sdate('invoice_date')} IS NULL) AS BIGINT) AS bad_dates
FROM invoice_lines GROUP BY 1
"""


def _layout_cols() -> str:
    head = [
        ("product_code", "Código Produto"), ("product_name", "Nome Produto"), ("brand", "Marca"),
        ("CASE WHEN inactive THEN 'Inativo' ELSE 'Ativo' END", "Inativo"),
        ("CASE WHEN in_transit THEN 'Sim' ELSE 'Não' END", "Em Trânsito"),
        ("lot_count", "Qtd. Lotes"), ("expiry", "Validade"), ("po_number", "Ordem de Compra"),
        ("incoming", "Qtd a Receber"), ("balance", "Saldo Total"), ("cover_months", "Tempo de Estoque"),
        ("CASE WHEN buy THEN 'Sim' ELSE 'Não' END", "Comprar(S/N)"), ("reorder_qty", "Unidade de Compra"),
        ("last_purchase_date", "Data Última Compra"), ("abc_qty", "ABC Qtd"), ("abc_value", "ABC Valor"),
        ("abc_brand", "ABC MARCA Qtd"),
    ]
    months = [(month_column(m), m.strftime("%B, %Y")) for m in _WINDOW]
    tail = [
        ("coalesce(CAST(active_month_avg AS VARCHAR), '-')", "Media"), ("total_qty", "Total"),
        ("on_hand", "Qtde Disponível"),
    ]
    return ", ".join(f'{e} AS "{h}"' for e, h in [*head, *months, *tail])


REPORT_LAYOUT_SQL = _with(
    _POSITION + f"SELECT {_layout_cols()} FROM (SELECT *, {_classes()} FROM ranked)"
)


# --- raw export lines ---------------------------------------------------------------------------

def _latin1(c: str) -> str:
    """ISO-8859-1 bytes as text: every byte is the code point of the same value."""
    return (
        f"array_to_string(list_transform(range(0, octet_length({c})::BIGINT), "
        f"lambda i: chr(('0x' || substr(hex({c}), (2 * i + 1)::BIGINT, 2))::INTEGER)), '')"
    )


_FILE_SOURCES = (
    ("sales", "TI-PBI_VendasProdutos.txt"),
    ("stock", "CF_TI-PBI_Estoque.txt"),
    ("orders", "TI-PBI_ItensOrdensCompras.txt"),
    ("lots", "TI-PBI_EstoqueLote.txt"),
)
_HEADERS = {
    "sales": (("Código Prod/Serv", "product_code"), ("Nome Prod/Serv", "product_name"), ("Marca", "brand"),
              ("Quantidade", "qty"), ("Data Emissão NF", "invoice_date")),
    "stock": (("Código Produto", "product_code"), ("Nome do Produto", "product_name"), ("Marca", "brand"),
              ("Qtde Disponível", "on_hand"), ("Inativo", "inactive")),
    "orders": (("Cód.Pr.Sv.", "product_code"), ("Produto/Sv.", "product_name"), ("Nr.OC", "po_number"),
               ("Situação", "status"), ("Em Trânsito", "in_transit")),
    "lots": (("Código Produto", "product_code"), ("Nome do Produto", "product_name"), ("Marca", "brand"),
             ("Validade", "expiry"), ("S", "lot_qty"), ("Data Última Compra", "last_purchase_date")),
}
_REQUIRED = {
    "sales": ("Código Prod/Serv", "Quantidade", "Data Emissão NF", "Marca"),
    "stock": ("Código Produto", "Qtde Disponível", "Inativo", "Marca"),
    "orders": ("Situação", "Cód.Pr.Sv.", "Nr.OC", "Em Trânsito"),
    "lots": ("Código Produto", "Validade", "S"),
}


def _list(values) -> str:
    return "[" + ", ".join(f"'{v}'" for v in values) + "]::VARCHAR[]"


def _source_case(c: str = "file_name") -> str:
    return "CASE " + " ".join(f"WHEN {c} = '{f}' THEN '{s}'" for s, f in _FILE_SOURCES) + " END"


def _map_case(source: str, header: str) -> str:
    whens = " ".join(
        f"WHEN {source} = '{s}' AND {header} = '{h}' THEN '{col}'" for s, m in _HEADERS.items() for h, col in m
    )
    return f"CASE {whens} END"


_LOT_POS = (
    "CASE WHEN coalesce(list_position(header, 'Data Última Compra'), 0) > 0 "
    "THEN list_position(header, 'Data Última Compra') WHEN len(header) >= 8 THEN 8 END"
)

_EXPORT_BASE = f"""
WITH lines AS (
  SELECT folder, file_name, line_no, regexp_replace({_latin1('payload')}, '\\r$', '') AS text
  FROM export_lines),
split AS (SELECT folder, file_name, line_no, string_split(text, '|') AS raw FROM lines),
hdr AS (
  SELECT folder, file_name, raw AS header, len(raw) AS n, {_source_case()} AS source
  FROM split WHERE line_no = 1),
data AS (
  SELECT s.folder, s.file_name, s.line_no, s.raw, CAST(len(s.raw) AS BIGINT) AS field_count, h.header, h.n,
         h.source, coalesce(len(s.raw) <> h.n, true) AS malformed
  FROM split s LEFT JOIN hdr h ON h.folder = s.folder AND h.file_name = s.file_name
  WHERE s.line_no > 1)
"""

READ_EXPORT_SQL = (
    _EXPORT_BASE
    + """
SELECT folder, file_name, line_no, list_transform(raw, lambda x: nullif(x, '')) AS fields, field_count, malformed
FROM data
"""
)

MAP_HEADERS_SQL = (
    _EXPORT_BASE
    + f"""
, fields AS (
  SELECT folder, file_name, source, NOT list_contains(header, 'Data Última Compra') AS no_named_date,
         unnest(range(1, len(header) + 1)) AS position, unnest(header) AS header
  FROM hdr)
SELECT folder, file_name, CAST(position AS BIGINT) AS position, header,
       CASE WHEN source = 'lots' AND no_named_date AND position = 8 THEN 'last_purchase_date'
            ELSE {_map_case('source', 'header')} END AS "column"
FROM fields
"""
)

POSITIONAL_COLUMN_SQL = (
    _EXPORT_BASE
    + f"""
SELECT folder, CAST({_LOT_POS} AS BIGINT) AS date_position,
       CASE WHEN ({_LOT_POS}) IS NOT NULL THEN header[{_LOT_POS}] END AS date_header
FROM hdr WHERE file_name = 'TI-PBI_EstoqueLote.txt'
"""
)


def _canonical_case() -> str:
    return "CASE " + " ".join(f"WHEN source = '{s}' THEN {_list([c for _, c in m])}" for s, m in _HEADERS.items()) + " END"


DEFAULT_COLUMNS_SQL = (
    _EXPORT_BASE
    + f"""
, sup AS (
  SELECT folder, source, {_canonical_case()} AS canon,
         list_concat(
           list_filter(list_transform(header, lambda h: {_map_case('source', 'h')}), lambda x: x IS NOT NULL),
           CASE WHEN source = 'lots' AND ({_LOT_POS}) IS NOT NULL THEN ['last_purchase_date'] ELSE [] END::VARCHAR[]
         ) AS supplied
  FROM hdr WHERE source IS NOT NULL)
SELECT folder, source, "column" FROM (
  SELECT folder, source, unnest(list_filter(canon, lambda c: NOT list_contains(supplied, c))) AS "column" FROM sup)
"""
)


def _required_case() -> str:
    return "CASE " + " ".join(f"WHEN g.source = '{s}' THEN {_list(r)}" for s, r in _REQUIRED.items()) + " END"


VALIDATE_INPUTS_SQL = (
    _EXPORT_BASE
    + f"""
, stats AS (
  SELECT folder, file_name, {_source_case()} AS source, count(*) AS lines,
         count(*) FILTER (WHERE line_no > 1) AS data_rows, arg_min(raw, line_no) AS header
  FROM split GROUP BY folder, file_name),
grid AS (
  SELECT f.folder, s.source FROM (SELECT DISTINCT folder FROM export_lines) f
  CROSS JOIN (VALUES ('sales'), ('stock'), ('orders'), ('lots')) s(source)),
v AS (
  SELECT g.folder, g.source, coalesce(st.lines, 0) > 0 AS present, CAST(coalesce(st.data_rows, 0) AS BIGINT) AS data_rows,
         CASE WHEN coalesce(st.lines, 0) > 0
              THEN list_filter({_required_case()}, lambda h: NOT list_contains(st.header, h))
              ELSE []::VARCHAR[] END AS missing
  FROM grid g LEFT JOIN stats st ON st.folder = g.folder AND st.source = g.source)
SELECT folder, source, present, data_rows, missing,
       CASE WHEN source IN ('sales', 'stock') THEN present AND data_rows > 0 AND len(missing) = 0
            ELSE len(missing) = 0 END AS passed
FROM v
"""
)


def _field(name: str) -> str:
    p = f"coalesce(list_position(header, '{name}'), 0)"
    return f"(CASE WHEN {p} > 0 THEN nullif(raw[{p}], '') END)"


def _good(file_name: str) -> str:
    return f"FROM data WHERE file_name = '{file_name}' AND NOT malformed"


INGEST_SALES_EXPORT_SQL = (
    _EXPORT_BASE
    + f"""
SELECT folder, line_no, {_key(_field('Código Prod/Serv'))} AS product_code, {_field('Nome Prod/Serv')} AS product_name,
       {_brand(_field('Marca'))} AS brand, {_int(_field('Quantidade'))} AS qty,
       {_sdate(_field('Data Emissão NF'))} AS invoice_date
{_good('TI-PBI_VendasProdutos.txt')}
"""
)

INGEST_STOCK_EXPORT_SQL = (
    _EXPORT_BASE
    + f"""
SELECT folder, line_no, {_key(_field('Código Produto'))} AS product_code, {_field('Nome do Produto')} AS product_name,
       {_brand(_field('Marca'))} AS brand,
       CASE WHEN list_contains(header, 'Qtde Disponível') THEN {_int(_field('Qtde Disponível'))} END AS on_hand,
       coalesce(lower({_trim(_field('Inativo'))}) IN ('1', 'inativo', 'sim'), false) AS inactive
{_good('CF_TI-PBI_Estoque.txt')}
"""
)

INGEST_PO_EXPORT_SQL = (
    _EXPORT_BASE
    + f"""
SELECT folder, line_no, {_field('Nr.OC')} AS po_number, {_key(_field('Cód.Pr.Sv.'))} AS product_code,
       {_field('Produto/Sv.')} AS product_name, {_field('Situação')} AS status,
       coalesce(contains(lower({_field('Em Trânsito')}), 'sim'), false) AS in_transit
{_good('TI-PBI_ItensOrdensCompras.txt')}
"""
)

_LOT_DATE_TEXT = f"(CASE WHEN ({_LOT_POS}) IS NOT NULL THEN nullif(raw[{_LOT_POS}], '') END)"

INGEST_LOT_EXPORT_SQL = (
    _EXPORT_BASE
    + f"""
SELECT folder, line_no, {_key(_field('Código Produto'))} AS product_code, {_field('Nome do Produto')} AS product_name,
       {_brand(_field('Marca'))} AS brand, {_field('Validade')} AS expiry, {_int(_field('S'))} AS lot_qty,
       {_ldate(_LOT_DATE_TEXT)} AS last_purchase_date
{_good('TI-PBI_EstoqueLote.txt')}
"""
)


# --- the report per export folder ---------------------------------------------------------------

def _folder_report() -> str:
    k = "x.folder = u.folder AND x.product_code = u.product_code"

    def j(alias: str) -> str:
        return k.replace("x.", f"{alias}.")

    months = ",\n       ".join(
        f"CAST(coalesce(sum(qty) FILTER (WHERE month = DATE '{m.isoformat()}'), 0) AS BIGINT) AS {month_column(m)}"
        for m in _WINDOW
    )
    filled = ", ".join(f"coalesce(d.{month_column(m)}, 0) AS {month_column(m)}" for m in _WINDOW)
    return f"""
, ok AS (
  SELECT folder FROM (
    SELECT g.folder, g.source, coalesce(st.lines, 0) > 0 AS present, coalesce(st.data_rows, 0) AS data_rows,
           st.header
    FROM (SELECT f.folder, s.source FROM (SELECT DISTINCT folder FROM export_lines) f
          CROSS JOIN (VALUES ('sales'), ('stock')) s(source)) g
    LEFT JOIN (SELECT folder, {_source_case()} AS source, count(*) AS lines,
                      count(*) FILTER (WHERE line_no > 1) AS data_rows, arg_min(raw, line_no) AS header
               FROM split GROUP BY folder, file_name) st ON st.folder = g.folder AND st.source = g.source)
  GROUP BY folder
  HAVING bool_and(present AND data_rows > 0 AND len(list_filter(
      CASE WHEN source = 'sales' THEN {_list(_REQUIRED['sales'])} ELSE {_list(_REQUIRED['stock'])} END,
      lambda h: NOT list_contains(header, h))) = 0)),
sales AS (
  SELECT folder, line_no AS src_order, {_key(_field('Código Prod/Serv'))} AS product_code,
         {_brand(_field('Marca'))} AS brand, {_int(_field('Quantidade'))} AS qty,
         {_sdate(_field('Data Emissão NF'))} AS invoice_date
  {_good('TI-PBI_VendasProdutos.txt')} AND folder IN (SELECT folder FROM ok)),
stock AS (
  SELECT folder, line_no AS src_order, {_key(_field('Código Produto'))} AS product_code,
         {_field('Nome do Produto')} AS product_name, {_brand(_field('Marca'))} AS brand,
         CASE WHEN list_contains(header, 'Qtde Disponível') THEN {_int(_field('Qtde Disponível'))} END AS on_hand,
         coalesce(lower({_trim(_field('Inativo'))}) IN ('1', 'inativo', 'sim'), false) AS inactive
  {_good('CF_TI-PBI_Estoque.txt')} AND folder IN (SELECT folder FROM ok)),
orders AS (
  SELECT folder, line_no AS src_order, {_key(_field('Cód.Pr.Sv.'))} AS product_code, {_field('Nr.OC')} AS po_number,
         coalesce({_field('Situação')} IN {_OPEN}, false) AS open,
         coalesce(contains(lower({_field('Em Trânsito')}), 'sim'), false) AS in_transit
  {_good('TI-PBI_ItensOrdensCompras.txt')} AND folder IN (SELECT folder FROM ok)),
lots AS (
  SELECT folder, line_no AS src_order, {_key(_field('Código Produto'))} AS product_code,
         {_field('Nome do Produto')} AS product_name, {_brand(_field('Marca'))} AS brand,
         {_field('Validade')} AS expiry, {_ldate(_LOT_DATE_TEXT)} AS last_purchase_date
  {_good('TI-PBI_EstoqueLote.txt')} AND folder IN (SELECT folder FROM ok)),
counted AS (
  SELECT folder, product_code, CAST(date_trunc('month', invoice_date) AS DATE) AS month, qty
  FROM sales WHERE product_code IS NOT NULL AND invoice_date IS NOT NULL),
demand AS (SELECT folder, product_code, {months} FROM counted GROUP BY folder, product_code),
demand_m AS (
  SELECT *, CAST({_sum_cols(_WINDOW)} AS BIGINT) AS total_qty, {_pos_avg(_WINDOW)} AS active_month_avg FROM demand),
stock_rows AS (
  SELECT folder, product_code, src_order AS stock_src_order, on_hand, inactive FROM stock
  WHERE product_code IS NOT NULL),
open_lines AS (
  SELECT folder, product_code, src_order AS po_src_order, po_number, in_transit FROM orders
  WHERE product_code IS NOT NULL AND open),
lot_sum AS (
  SELECT folder, product_code, first(expiry ORDER BY src_order) FILTER (WHERE {_clean('expiry')} IS NOT NULL) AS expiry,
         CAST(count(*) AS BIGINT) AS lot_count, max(last_purchase_date) AS last_purchase_date
  FROM lots WHERE product_code IS NOT NULL GROUP BY folder, product_code),
catalog AS (
  SELECT folder, product_code, first(product_name ORDER BY priority, src_order) AS product_name
  FROM (SELECT folder, product_code, product_name, 1 AS priority, src_order FROM lots WHERE product_code IS NOT NULL
        UNION ALL
        SELECT folder, product_code, product_name, 2, src_order FROM stock WHERE product_code IS NOT NULL)
  GROUP BY folder, product_code),
sales_brands AS (SELECT DISTINCT folder, product_code, brand FROM sales WHERE product_code IS NOT NULL AND brand IS NOT NULL),
stock_brands AS (SELECT DISTINCT folder, product_code, brand FROM stock WHERE product_code IS NOT NULL AND brand IS NOT NULL),
universe AS (
  SELECT folder, product_code FROM stock_rows UNION SELECT folder, product_code FROM demand
  UNION SELECT folder, product_code FROM open_lines UNION SELECT folder, product_code FROM lot_sum),
pos_raw AS (
  SELECT u.folder, u.product_code, c.product_name, coalesce(sb.brand, kb.brand) AS brand,
         coalesce(s.inactive, false) AS inactive, coalesce(o.in_transit, false) AS in_transit,
         l.lot_count, l.expiry, o.po_number,
         CAST(CASE WHEN coalesce(o.in_transit, false) THEN 1 ELSE 0 END AS BIGINT) AS incoming,
         l.last_purchase_date, coalesce(d.total_qty, 0) AS total_qty, coalesce(s.on_hand, 0) AS on_hand,
         d.active_month_avg, {filled}
  FROM universe u
  LEFT JOIN stock_rows s ON {j('s')}
  LEFT JOIN open_lines o ON {j('o')}
  LEFT JOIN sales_brands sb ON {j('sb')}
  LEFT JOIN stock_brands kb ON {j('kb')}
  LEFT JOIN catalog c ON {j('c')}
  LEFT JOIN lot_sum l ON {j('l')}
  LEFT JOIN demand_m d ON {j('d')}),
positions AS (SELECT *, coalesce(cover_months < 6, false) AS buy FROM ({_measures('pos_raw')})),
ranked AS (
  SELECT *, CASE WHEN sum(total_qty) OVER (PARTITION BY folder) <> 0 THEN
           CAST(sum(total_qty) OVER (PARTITION BY folder ORDER BY total_qty DESC, product_code ASC NULLS FIRST,
                po_number ASC NULLS FIRST, in_transit ASC NULLS FIRST, brand ASC NULLS FIRST,
                on_hand ASC NULLS FIRST, inactive ASC NULLS FIRST
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
           / CAST(sum(total_qty) OVER (PARTITION BY folder) AS DOUBLE) END AS share
  FROM positions)
SELECT folder, {_REPORT_COLS} FROM (SELECT *, {_classes()} FROM ranked)
"""


REPLENISHMENT_REPORT_BY_FOLDER_SQL = _EXPORT_BASE + _folder_report()


# --- smoothing, top products, merged columns ---------------------------------------------------

SMOOTHED_DEMAND_SQL = _with(
    f"""
, hist AS (
  SELECT k.product_code, CAST(m.month AS DATE) AS month,
         CAST(date_diff('month', DATE '{_HISTORY[0]}', CAST(m.month AS DATE)) AS INTEGER) AS idx,
         CAST(coalesce(sum(c.qty), 0) AS BIGINT) AS qty
  FROM demand k
  CROSS JOIN (SELECT unnest(generate_series(DATE '{_HISTORY[0]}', DATE '{_HISTORY[-1]}', INTERVAL 1 MONTH)) AS month) m
  LEFT JOIN counted c ON c.product_code = k.product_code AND c.month = CAST(m.month AS DATE)
  GROUP BY k.product_code, m.month),
rec AS (
  SELECT product_code, idx, month, qty, CAST(qty AS DOUBLE) AS level FROM hist WHERE idx = 0
  UNION ALL
  SELECT h.product_code, h.idx, h.month, h.qty, 0.3 * CAST(h.qty AS DOUBLE) + 0.7 * r.level
  FROM rec r JOIN hist h ON h.product_code = r.product_code AND h.idx = r.idx + 1)
SELECT product_code, month, qty, level FROM rec
""",
    recursive=True,
)

APPROX_TOP_PRODUCTS_SQL = _with(
    "SELECT product_code, total_qty AS est_qty FROM demand_m ORDER BY total_qty DESC, product_code LIMIT 20"
)

COALESCE_CONFLICTS_SQL = _with(
    """
, stock_first AS (
  SELECT product_code, first(product_name ORDER BY src_order) AS product_name, first(brand ORDER BY src_order) AS brand
  FROM stock WHERE product_code IS NOT NULL GROUP BY product_code)
SELECT u.product_code, s.product_name, coalesce(s.brand, l.brand) AS brand
FROM universe u
LEFT JOIN stock_first s ON s.product_code = u.product_code
LEFT JOIN lot_sum l ON l.product_code = u.product_code
"""
)

# Deliveries with their key and dates, and each order's issue date.
_DELIVERIES = f"""
, deliveries AS (
  SELECT src_order, po_number, {_key('product_code')} AS product_code, supplier_code, received_date,
         {_sdate('received_date')} AS received, {_sdate('expected_date')} AS expected, {_int('delivery_qty')} AS qty
  FROM po_deliveries),
lead AS (
  SELECT d.product_code, CAST(count(*) AS BIGINT) AS deliveries,
         median(date_diff('day', o.issued, d.received)) * 12 / 365 AS lead_months
  FROM deliveries d
  JOIN (SELECT po_number, min({_sdate('issued_date')}) AS issued FROM po_lines GROUP BY po_number) o USING (po_number)
  WHERE d.product_code IS NOT NULL AND d.received >= o.issued GROUP BY d.product_code)
"""

SUPPLIER_LEAD_TIME_SQL = _with(
    _DELIVERIES + "SELECT product_code, deliveries, lead_months, CAST(ceil(lead_months) AS BIGINT) AS buy_below FROM lead"
)

_POINTS = f"""
, spread AS (
  SELECT d.product_code, d.total_qty / 12.0 AS mean_demand,
         (SELECT stddev_pop(x) FROM (SELECT unnest([{_MONTHS}]) AS x)) AS demand_sd, coalesce(l.lead_months, 6.0) AS lead_months
  FROM demand_m d LEFT JOIN lead l USING (product_code)),
points AS (
  SELECT *, CASE WHEN mean_demand > 0 THEN 1.65 * demand_sd * sqrt(lead_months) ELSE 0.0 END AS safety_stock,
         CASE WHEN mean_demand > 0 THEN mean_demand * lead_months + 1.65 * demand_sd * sqrt(lead_months) ELSE 0.0 END
           AS reorder_point
  FROM spread)
"""

REORDER_POINT_SQL = _with(
    _DELIVERIES
    + _POINTS
    + """
SELECT product_code, CAST(mean_demand AS DOUBLE) AS mean_demand, demand_sd, CAST(lead_months AS DOUBLE) AS lead_months,
       CAST(safety_stock AS DOUBLE) AS safety_stock, CAST(reorder_point AS DOUBLE) AS reorder_point FROM points
"""
)

DRAFT_ORDERS_SQL = _with(
    _GRAIN
    + _DELIVERIES
    + _POINTS
    + f"""
, suppliers AS (
  SELECT product_code, first(supplier_code ORDER BY received DESC, supplier_code) AS supplier_code
  FROM deliveries WHERE received IS NOT NULL AND {_clean('supplier_code')} IS NOT NULL GROUP BY product_code)
SELECT g.product_code, s.supplier_code, g.balance, g.reorder_qty AS order_qty
FROM ({_measures('(SELECT product_code, on_hand, total_qty, ordered AS incoming FROM grain_raw)')}) g
JOIN points p ON p.product_code = g.product_code
LEFT JOIN suppliers s ON s.product_code = g.product_code
WHERE g.reorder_qty > 0 AND p.reorder_point - g.balance > 0.000001
"""
)

STOCK_PROJECTION_SQL = _with(
    _GRAIN
    + _DELIVERIES
    + """
, due AS (
  SELECT product_code, greatest(date_trunc('month', expected), DATE '2025-01-01') AS month, qty
  FROM deliveries d
  WHERE expected IS NOT NULL AND (received_date IS NULL OR trim(received_date) = '')
    AND EXISTS (FROM open_lines o WHERE o.po_number = d.po_number AND o.product_code = d.product_code)),
ahead AS (SELECT k, CAST(DATE '2024-12-01' + to_months(k) AS DATE) AS month FROM (SELECT unnest(range(1, 13))::INTEGER AS k))
SELECT g.product_code, a.month,
       CAST(coalesce(sum(d.qty) FILTER (WHERE d.month = a.month), 0) AS BIGINT) AS incoming,
       CAST(g.on_hand + coalesce(sum(d.qty) FILTER (WHERE d.month <= a.month), 0)
            - (greatest(g.total_qty, 0) * a.k + 11) // 12 AS BIGINT) AS closing
FROM grain_raw g CROSS JOIN ahead a LEFT JOIN due d ON d.product_code = g.product_code
GROUP BY g.product_code, g.on_hand, g.total_qty, a.k, a.month
"""
)

EXPIRY_RISK_SQL = _with(
    f"""
, cover AS (
  SELECT s.product_code,
         CASE WHEN max(d.total_qty) > 0 THEN sum(s.on_hand) * 365 // max(d.total_qty) END AS cover_days
  FROM stock_rows s LEFT JOIN demand_m d USING (product_code) GROUP BY s.product_code HAVING sum(s.on_hand) > 0),
dated AS (
  SELECT src_order, {_key('product_code')} AS product_code, lot_code, warehouse, {_sdate('expiry')} AS expiry,
         {_int('lot_qty')} AS lot_qty FROM stock_lots)
SELECT l.*, date_diff('day', DATE '{REPORT_DATE}', l.expiry) AS days_left, CAST(c.cover_days AS BIGINT) AS cover_days
FROM dated l JOIN cover c USING (product_code)
WHERE l.lot_qty > 0 AND l.expiry IS NOT NULL
  AND (c.cover_days IS NULL OR date_diff('day', DATE '{REPORT_DATE}', l.expiry) < c.cover_days)
"""
)

REPORT_CHANGES_SQL = _with(
    _GRAIN
    + f"""
, runs AS (
  SELECT g.product_code, g.on_hand, g.incoming, r.last,
         CAST(coalesce(sum(c.qty), 0) AS BIGINT) AS total_qty
  FROM grain_raw g CROSS JOIN (VALUES (DATE '2024-11-01'), (DATE '2024-12-01')) r(last)
  LEFT JOIN counted c ON c.product_code = g.product_code AND c.month BETWEEN r.last - INTERVAL 11 MONTH AND r.last
  GROUP BY ALL),
rated AS (
  SELECT *, coalesce(cover_months < 6, false) AS buy,
         CASE WHEN sum(total_qty) OVER (PARTITION BY last) <> 0 THEN
           CAST(sum(total_qty) OVER (PARTITION BY last ORDER BY total_qty DESC, product_code
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
           / CAST(sum(total_qty) OVER (PARTITION BY last) AS DOUBLE) END AS share
  FROM ({_measures('runs')})),
classed AS (SELECT *, {_classes()} FROM rated)
SELECT a.product_code, a.abc_qty AS abc_before, b.abc_qty AS abc_after, a.buy AS buy_before, b.buy AS buy_after,
       a.reorder_qty AS reorder_before, b.reorder_qty AS reorder_after
FROM classed a JOIN classed b ON a.product_code = b.product_code AND a.last < b.last
WHERE a.abc_qty IS DISTINCT FROM b.abc_qty OR a.buy <> b.buy
"""
)

# Month by month: i is the place of the month in the history, h the history with index 1 its first month.
_YEAR = "list_sum(h[i - 10 : i + 1])"
_CLOSING = "(stock + due - least(stock + due, greatest(h[i + 1], 0)))"
_COVER = f"round_even({_CLOSING} / ({_YEAR} / 12.0), 0)"
_BUYS = f"({_YEAR} > 0 AND (({_COVER} > 0 AND {_COVER} < 6) OR (policy = 'stockout' AND {_COVER} <= 0)))"

POLICY_BACKTEST_SQL = _with(
    f"""
, long_history AS (
  SELECT k.product_code, CAST(m.month AS DATE) AS month, CAST(coalesce(sum(c.qty), 0) AS BIGINT) AS qty
  FROM demand k
  CROSS JOIN (SELECT unnest(generate_series(DATE '{_HISTORY[0]}', DATE '{_HISTORY[-1]}', INTERVAL 1 MONTH)) AS month) m
  LEFT JOIN counted c ON c.product_code = k.product_code AND c.month = CAST(m.month AS DATE)
  GROUP BY k.product_code, m.month),
histories AS (SELECT product_code, list(qty ORDER BY month) AS h FROM long_history GROUP BY product_code),
replay AS (
  SELECT product_code, policy, h, 12 AS i, CAST(greatest(list_sum(h[1:12]), 0) AS BIGINT) AS stock, CAST(0 AS BIGINT) AS due,
         CAST(0 AS BIGINT) AS orders, CAST(0 AS BIGINT) AS ordered, CAST(0 AS BIGINT) AS lost, CAST(0 AS BIGINT) AS short_months
  FROM histories CROSS JOIN (VALUES ('buy'), ('stockout')) p(policy)
  UNION ALL
  SELECT product_code, policy, h, i + 1, CAST({_CLOSING} AS BIGINT),
         CAST(CASE WHEN {_BUYS} THEN greatest({_YEAR} - {_CLOSING}, 0) ELSE 0 END AS BIGINT),
         CAST(orders + CASE WHEN {_BUYS} THEN 1 ELSE 0 END AS BIGINT),
         CAST(ordered + CASE WHEN {_BUYS} THEN greatest({_YEAR} - {_CLOSING}, 0) ELSE 0 END AS BIGINT),
         CAST(lost + greatest(greatest(h[i + 1], 0) - stock - due, 0) AS BIGINT),
         CAST(short_months + CASE WHEN greatest(h[i + 1], 0) > stock + due THEN 1 ELSE 0 END AS BIGINT)
  FROM replay WHERE i < 36)
SELECT product_code, policy, orders, ordered, lost, short_months, stock AS closing FROM replay WHERE i = 36
""",
    recursive=True,
)
