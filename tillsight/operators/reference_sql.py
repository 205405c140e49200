"""Reference SQL for the queries, in DuckDB's dialect, used to test the Spark operators.

Each ``*_SQL`` constant states what one query returns, written independently
of the DataFrame code: plain SQL over views named as the landed tables
(``retail_events``, ``event_lines``, ``stores``, ``products``,
``promotions``). Money means are rounded from exact integer sums, so the
statements are exact at any size. ``QUERY_SQL`` maps query names to them.
"""

from __future__ import annotations

from tillsight.functions.numeric import DIGITS_PATTERN, FINITE_NUMBER_PATTERN, PLAIN_DECIMAL_PATTERN
from tillsight.functions.text import UNICODE_SPACE_CLASS
from tillsight.functions.timestamps import PADDED_SHAPE, SPACE_OR_T_SEPARATED, SPACE_SEPARATED
from tillsight.schemas import EVENT_FIELDS, KEYED_COLUMNS

_NONZERO = r"\A[+-]?[0-9.]*[1-9]"


def _utrim(expr: str) -> str:
    c = UNICODE_SPACE_CLASS
    return f"regexp_replace({expr}, '\\A{c}+|{c}+\\z', '', 'g')"


def _ptrim(expr: str) -> str:
    return f"regexp_replace({expr}, '\\A[\\x00-\\x20]+|[\\x00-\\x20]+\\z', '', 'g')"


def _time(expr: str, pattern: str = SPACE_SEPARATED) -> str:
    """A real date-time parsed from text, else NULL."""
    p = [f"TRY_CAST(regexp_extract({expr}, '{pattern}', {i}) AS INTEGER)" for i in range(1, 7)]
    valid_date = f"TRY_CAST(printf('%04d-%02d-%02d', {p[0]}, {p[1]}, {p[2]}) AS DATE) IS NOT NULL"
    return (
        f"CASE WHEN regexp_matches({expr}, '{pattern}') AND {p[3]} < 24 AND {p[4]} < 60 AND {p[5]} < 60 "
        f"AND {valid_date} THEN make_timestamp({p[0]}, {p[1]}, {p[2]}, {p[3]}, {p[4]}, CAST({p[5]} AS DOUBLE)) END"
    )


def _finite(expr: str) -> str:
    return f"coalesce(regexp_matches({expr}, '{FINITE_NUMBER_PATTERN}'), false)"


def _negative(expr: str) -> str:
    return f"(starts_with({expr}, '-') AND regexp_matches({expr}, '{_NONZERO}'))"


def _positive(expr: str) -> str:
    return f"(NOT starts_with({expr}, '-') AND regexp_matches({expr}, '{_NONZERO}'))"


def _blank(expr: str) -> str:
    return f"({expr} IS NULL OR {expr} = '')"


def _half_up_int(numerator: str, denominator: str) -> str:
    """round_half_up(numerator / denominator) for whole numbers, denominator > 0."""
    return f"(sign({numerator}) * ((2 * abs({numerator}) + ({denominator})) // (2 * ({denominator}))))"


def money_total(expr: str, scale: int = 10) -> str:
    """Exact sum of a decimal of the given scale, rounded half up to cents, as DOUBLE."""
    units = f"CAST(sum({expr}) * {10**scale} AS HUGEINT)"
    return f"CAST({_half_up_int(units, str(10 ** (scale - 2)))} AS DOUBLE) / 100"


def money_mean(expr: str, scale: int = 10) -> str:
    """Exact mean of a decimal of the given scale, rounded half up to cents, as DOUBLE."""
    units = f"CAST(sum({expr}) * {10**scale} AS HUGEINT)"
    return f"CAST({_half_up_int(units, f'count({expr}) * {10 ** (scale - 2)}')} AS DOUBLE) / 100"


# --- The keyed table ---------------------------------------------------------

_TRIMMED = ",\n    ".join(f"{_utrim(f)} AS t_{f}" for f in EVENT_FIELDS)

_ACCEPTED = " AND ".join(
    [f"NOT {_blank('t_' + f)}" for f in ("event_id", "transaction_id", "store_id", "product_id", "event_timestamp")]
    + ["event_time IS NOT NULL", _finite("t_quantity"), _positive("t_quantity")]
    + [f"{_finite('t_' + a)} AND NOT {_negative('t_' + a)}" for a in ("unit_price", "discount_amount", "final_price")]
    + [
        "t_store_id IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL)",
        "t_product_id IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)",
    ]
)

_VALUES = ",\n    ".join(f"coalesce(t_{c}, '') AS {c}" for c in KEYED_COLUMNS[1:])

KEYED_CTES = f"""
WITH _trimmed AS (
  SELECT source_file, line_number,
    {_TRIMMED}
  FROM retail_events
), _timed AS (
  SELECT *, {_time('t_event_timestamp')} AS event_time FROM _trimmed
), _accepted AS (
  SELECT *,
    t_store_id || '#' || CAST(CAST(9223372036854775807 AS HUGEINT) - epoch_ms(event_time) AS VARCHAR)
      || '#' || t_event_id AS row_key
  FROM _timed
  WHERE coalesce({_ACCEPTED}, false)
), keyed AS (
  SELECT row_key,
    {_VALUES}
  FROM _accepted
  QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY source_file DESC, line_number DESC) = 1
), typed AS (
  SELECT row_key, transaction_id, {_time('event_timestamp')} AS event_timestamp, payment_type, loyalty_flag,
    product_id, product_name, category, store_id, store_city, province, store_region,
    TRY_CAST(trunc(TRY_CAST(quantity AS DECIMAL(38, 10))) AS INTEGER) AS quantity,
    TRY_CAST(unit_price AS DECIMAL(10, 2)) AS unit_price,
    TRY_CAST(discount_amount AS DECIMAL(10, 2)) AS discount_amount,
    TRY_CAST(final_price AS DECIMAL(10, 2)) AS final_price,
    promotion_flag
  FROM keyed
), txn AS (
  SELECT transaction_id, store_id, store_city, province, store_region, payment_type, loyalty_flag,
    min(event_timestamp) AS transaction_timestamp,
    count(*) AS product_lines,
    count(DISTINCT product_id) AS distinct_products,
    CAST(sum(quantity) AS BIGINT) AS total_quantity,
    CAST(sum(final_price) AS DECIMAL(20, 2)) AS transaction_value
  FROM typed
  GROUP BY transaction_id, store_id, store_city, province, store_region, payment_type, loyalty_flag
)
"""

_FP = "TRY_CAST(final_price AS DECIMAL(28, 10))"
_DISC = "TRY_CAST(discount_amount AS DECIMAL(28, 10))"
_UNITS = "CAST(trunc(TRY_CAST(quantity AS DECIMAL(38, 10))) AS BIGINT)"


def _keyed_report(keys: str, baskets: bool, discount: bool = False, average: bool = True) -> str:
    cols = [keys, "count(*) AS sales_events"]
    if baskets:
        cols.append("count(DISTINCT transaction_id) AS total_transactions")
    cols.append(f"CAST(sum({_UNITS}) AS BIGINT) AS total_quantity")
    if discount:
        cols.append(f"{money_total(_DISC)} AS total_discount")
    cols.append(f"{money_total(_FP)} AS total_revenue")
    if average:
        cols.append(f"{money_mean(_FP)} AS average_event_value")
    return KEYED_CTES + f"SELECT {', '.join(cols)} FROM keyed GROUP BY {keys}"


REVENUE_BY_STORE_SQL = _keyed_report("store_id, store_city, store_region", baskets=False)
REVENUE_BY_CATEGORY_SQL = _keyed_report("category", baskets=False)
REVENUE_BY_PAYMENT_TYPE_SQL = _keyed_report("payment_type", baskets=True)
REVENUE_BY_LOYALTY_SQL = _keyed_report("loyalty_flag", baskets=True)
PROMOTION_IMPACT_SQL = _keyed_report("promotion_flag", baskets=True, discount=True)

_PRODUCT_ORDER = "ORDER BY total_{m} DESC, product_id, product_name, category LIMIT 10"
TOP_PRODUCTS_BY_REVENUE_SQL = (
    _keyed_report("product_id, product_name, category", baskets=False) + " " + _PRODUCT_ORDER.format(m="revenue")
)
TOP_PRODUCTS_BY_QUANTITY_SQL = (
    _keyed_report("product_id, product_name, category", baskets=False, average=False)
    + " "
    + _PRODUCT_ORDER.format(m="quantity")
)

LOAD_KEYED_EVENTS_SQL = KEYED_CTES + "SELECT * FROM keyed"

_CHANGE_TRIMMED = ",\n    ".join(f"{_utrim(f)} AS t_{f}" for f in EVENT_FIELDS)

APPLY_EVENT_CHANGES_SQL = KEYED_CTES + f"""
, _changes AS (
  SELECT change_id, change_time, upper({_utrim('op')}) AS op_norm,
    {_CHANGE_TRIMMED}
  FROM event_changes
), _change_times AS (
  SELECT *, {_time('t_event_timestamp')} AS event_time FROM _changes
), _usable AS (
  SELECT *,
    t_store_id || '#' || CAST(CAST(9223372036854775807 AS HUGEINT) - epoch_ms(event_time) AS VARCHAR)
      || '#' || t_event_id AS row_key
  FROM _change_times
  WHERE op_norm IN ('UPSERT', 'DELETE')
    AND NOT {_blank('t_store_id')} AND NOT {_blank('t_event_timestamp')} AND NOT {_blank('t_event_id')}
    AND event_time IS NOT NULL
    AND (op_norm = 'DELETE' OR coalesce({_ACCEPTED}, false))
), _latest AS (
  SELECT * FROM _usable
  QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY change_time DESC, change_id DESC) = 1
)
SELECT * FROM keyed WHERE row_key NOT IN (SELECT row_key FROM _latest)
UNION ALL
SELECT row_key,
    {_VALUES}
FROM _latest WHERE op_norm = 'UPSERT'
"""

KEYED_COUNT_SQL = KEYED_CTES + "SELECT count(*) AS key_count FROM keyed"
KEYED_SCAN_SQL = KEYED_CTES + "SELECT * FROM keyed ORDER BY row_key LIMIT 3"
DATASET_COUNTS_SQL = KEYED_CTES + (
    "SELECT count(*) AS total_events, count(DISTINCT transaction_id) AS total_transactions, "
    "count(DISTINCT store_id) AS total_stores, count(DISTINCT product_id) AS total_products FROM keyed"
)

LOAD_SUMMARY_SQL = f"""
WITH _trimmed AS (SELECT {_TRIMMED} FROM retail_events),
_timed AS (SELECT *, {_time('t_event_timestamp')} AS event_time FROM _trimmed),
_judged AS (SELECT coalesce({_ACCEPTED}, false) AS accepted FROM _timed)
SELECT count(*) AS processed, count(*) FILTER (WHERE accepted) AS inserted,
  count(*) FILTER (WHERE NOT accepted) AS rejected, CAST(0 AS BIGINT) AS errors
FROM _judged
"""

TYPED_EVENTS_SQL = KEYED_CTES + "SELECT * FROM typed"
TRANSACTION_SUMMARY_SQL = KEYED_CTES + "SELECT * FROM txn"

# --- Reports over the transaction roll-up ------------------------------------

_TV = "transaction_value"


def _mean_int(expr: str) -> str:
    """Exact mean of whole numbers rounded half up to 2 decimals, as DOUBLE."""
    return f"CAST({_half_up_int(f'CAST(sum({expr}) AS HUGEINT) * 100', f'count({expr})')} AS DOUBLE) / 100"


TRANSACTION_OVERVIEW_SQL = KEYED_CTES + f"""
SELECT count(*) AS total_transactions, {money_total(_TV, 2)} AS total_revenue,
  {money_mean(_TV, 2)} AS average_transaction_value,
  CAST(min({_TV}) AS DOUBLE) AS minimum_transaction_value, CAST(max({_TV}) AS DOUBLE) AS maximum_transaction_value,
  {_mean_int('total_quantity')} AS average_quantity_per_transaction,
  {_mean_int('distinct_products')} AS average_products_per_transaction
FROM txn
"""

TRANSACTIONS_BY_STORE_SQL = KEYED_CTES + f"""
SELECT store_id, store_city, store_region, count(*) AS total_transactions, {money_total(_TV, 2)} AS total_revenue,
  {money_mean(_TV, 2)} AS average_transaction_value,
  {_mean_int('total_quantity')} AS average_quantity_per_transaction,
  {_mean_int('distinct_products')} AS average_products_per_transaction
FROM txn GROUP BY store_id, store_city, store_region
"""

REGIONAL_PERFORMANCE_SQL = KEYED_CTES + f"""
SELECT store_region, count(DISTINCT store_id) AS total_stores, count(*) AS total_transactions,
  CAST(sum(total_quantity) AS BIGINT) AS total_quantity, {money_total(_TV, 2)} AS total_revenue,
  {money_mean(_TV, 2)} AS average_transaction_value,
  CAST({_half_up_int(f'CAST(sum({_TV}) * 100 AS HUGEINT)', 'count(DISTINCT store_id)')} AS DOUBLE) / 100
    AS average_revenue_per_store
FROM txn GROUP BY store_region
"""

HOURLY_ACTIVITY_SQL = KEYED_CTES + f"""
SELECT CAST(hour(transaction_timestamp) AS INTEGER) AS transaction_hour, count(*) AS total_transactions,
  CAST(sum(total_quantity) AS BIGINT) AS total_quantity, {money_total(_TV, 2)} AS total_revenue,
  {money_mean(_TV, 2)} AS average_transaction_value
FROM txn WHERE transaction_timestamp IS NOT NULL GROUP BY 1
"""

WEEKDAY_ACTIVITY_SQL = KEYED_CTES + f"""
SELECT dayname(transaction_timestamp) AS day_name, CAST(isodow(transaction_timestamp) AS INTEGER) AS day_order,
  count(*) AS total_transactions, CAST(sum(total_quantity) AS BIGINT) AS total_quantity,
  {money_total(_TV, 2)} AS total_revenue, {money_mean(_TV, 2)} AS average_transaction_value
FROM txn WHERE transaction_timestamp IS NOT NULL GROUP BY 1, 2
"""

BUSIEST_WEEKDAYS_SQL = (
    "SELECT day_name, total_transactions, total_quantity, total_revenue, average_transaction_value FROM ("
    + WEEKDAY_ACTIVITY_SQL
    + ")"
)

BUSIEST_HOURS_SQL = (
    "SELECT transaction_hour, total_transactions, total_revenue, average_transaction_value FROM ("
    + HOURLY_ACTIVITY_SQL
    + ") ORDER BY total_transactions DESC, transaction_hour LIMIT 5"
)

TOP_TRANSACTIONS_SQL = KEYED_CTES + f"""
SELECT transaction_id, store_id, product_lines, distinct_products, total_quantity, CAST({_TV} AS DOUBLE) AS {_TV}
FROM txn ORDER BY {_TV} DESC NULLS LAST, transaction_id, store_id, payment_type, loyalty_flag LIMIT 10
"""

TRANSACTION_CALENDAR_SQL = KEYED_CTES + """
SELECT transaction_id, transaction_timestamp, CAST(hour(transaction_timestamp) AS INTEGER) AS transaction_hour,
  dayname(transaction_timestamp) AS day_name, CAST(isodow(transaction_timestamp) AS INTEGER) AS day_number
FROM txn
"""

_STORE_ROUNDED = f"""
, per_store AS (
  SELECT store_region, store_id, count(*) AS store_transactions,
    CAST({_half_up_int(f'CAST(sum({_TV}) * 100 AS HUGEINT)', '1')} AS HUGEINT) AS revenue_cents,
    CAST({_half_up_int(f'CAST(sum({_TV}) * 100 AS HUGEINT)', f'count({_TV})')} AS HUGEINT) AS average_cents
  FROM txn GROUP BY store_region, store_id
)
"""

SALES_PER_STORE_BY_REGION_SQL = KEYED_CTES + _STORE_ROUNDED + f"""
SELECT store_region, count(*) AS total_stores, CAST(sum(store_transactions) AS BIGINT) AS total_transactions,
  CAST(sum(revenue_cents) AS DOUBLE) / 100 AS total_revenue,
  CAST({_half_up_int('sum(revenue_cents)', 'count(*)')} AS DOUBLE) / 100 AS average_revenue_per_store,
  CAST({_half_up_int('sum(average_cents)', 'count(average_cents)')} AS DOUBLE) / 100 AS average_transaction_value
FROM per_store GROUP BY store_region
"""

VIEW_CONSISTENCY_SQL = KEYED_CTES + """
SELECT (SELECT count(*) FROM typed) AS total_events, (SELECT count(*) FROM txn) AS total_transactions,
  (SELECT count(DISTINCT store_id) FROM txn) AS total_stores,
  (SELECT count(DISTINCT category) FROM typed) AS total_categories
"""

_STORE4_TOTALS = f"""
, store_totals AS (
  SELECT store_id, store_city, province, store_region, count(*) AS total_transactions,
    CAST(sum(total_quantity) AS BIGINT) AS total_quantity,
    CAST({_half_up_int(f'CAST(sum({_TV}) * 100 AS HUGEINT)', '1')} AS HUGEINT) AS revenue_cents,
    {money_mean(_TV, 2)} AS average_transaction_value
  FROM txn GROUP BY store_id, store_city, province, store_region
)
"""

STORE_REVENUE_RANK_SQL = KEYED_CTES + _STORE4_TOTALS + """
SELECT store_id, store_city, province, store_region, total_transactions, total_quantity,
  CAST(revenue_cents AS DOUBLE) / 100 AS total_revenue, average_transaction_value,
  CAST(rank() OVER (ORDER BY revenue_cents DESC) AS INTEGER) AS revenue_rank
FROM store_totals
"""

STORE_RANK_IN_REGION_SQL = KEYED_CTES + _STORE4_TOTALS + """
SELECT store_region, store_id, store_city, total_transactions, CAST(revenue_cents AS DOUBLE) / 100 AS total_revenue,
  average_transaction_value,
  CAST(rank() OVER (PARTITION BY store_region ORDER BY revenue_cents DESC) AS INTEGER) AS regional_revenue_rank
FROM store_totals
"""

STORE_REVENUE_DEVIATION_SQL = KEYED_CTES + _STORE4_TOTALS + f"""
, overall AS (SELECT {_half_up_int('sum(revenue_cents)', 'count(*)')} AS average_cents FROM store_totals)
SELECT store_id, store_city, province, store_region, total_transactions,
  CAST(revenue_cents AS DOUBLE) / 100 AS total_revenue,
  CAST(average_cents AS DOUBLE) / 100 AS overall_average_store_revenue,
  CAST(revenue_cents - average_cents AS DOUBLE) / 100 AS revenue_deviation,
  CASE WHEN average_cents <> 0 THEN
    CAST({_half_up_int('(revenue_cents - average_cents) * 10000', 'average_cents')} AS DOUBLE) / 100 END
    AS deviation_percent,
  CASE WHEN revenue_cents > average_cents THEN 'Above Average'
       WHEN revenue_cents < average_cents THEN 'Below Average' ELSE 'Average' END AS performance_status
FROM store_totals, overall
"""

REGIONAL_REVENUE_RANK_SQL = KEYED_CTES + f"""
, region_totals AS (
  SELECT store_region, count(DISTINCT store_id) AS total_stores, count(*) AS total_transactions,
    CAST({_half_up_int(f'CAST(sum({_TV}) * 100 AS HUGEINT)', '1')} AS HUGEINT) AS revenue_cents,
    {money_mean(_TV, 2)} AS average_transaction_value
  FROM txn GROUP BY store_region
)
SELECT store_region, total_stores, total_transactions, CAST(revenue_cents AS DOUBLE) / 100 AS total_revenue,
  average_transaction_value, CAST(rank() OVER (ORDER BY revenue_cents DESC) AS INTEGER) AS revenue_rank
FROM region_totals
"""

# --- Reports over the typed view ---------------------------------------------

_FP2, _DISC2 = "final_price", "discount_amount"

PROMOTION_BY_CATEGORY_SQL = KEYED_CTES + f"""
SELECT category, promotion_flag, count(*) AS sales_events, CAST(sum(quantity) AS BIGINT) AS total_quantity,
  {money_total(_DISC2, 2)} AS total_discount, {money_total(_FP2, 2)} AS total_revenue,
  {money_mean(_FP2, 2)} AS average_event_value
FROM typed GROUP BY category, promotion_flag
"""

_CATEGORY_TOTALS = f"""
, category_totals AS (
  SELECT category, count(*) AS sales_events, CAST(sum(quantity) AS BIGINT) AS total_quantity,
    CAST({_half_up_int(f'CAST(sum({_FP2}) * 100 AS HUGEINT)', '1')} AS HUGEINT) AS revenue_cents,
    {money_mean(_FP2, 2)} AS average_event_value
  FROM typed GROUP BY category
), grand AS (SELECT sum(revenue_cents) AS grand_cents FROM category_totals)
"""

CATEGORY_CONTRIBUTION_SQL = KEYED_CTES + _CATEGORY_TOTALS + f"""
SELECT category, sales_events, total_quantity, CAST(revenue_cents AS DOUBLE) / 100 AS total_revenue,
  average_event_value,
  CASE WHEN grand_cents <> 0 THEN
    CAST({_half_up_int('revenue_cents * 10000', 'grand_cents')} AS DOUBLE) / 100 END AS revenue_contribution_percent
FROM category_totals, grand
"""

CATEGORY_REVENUE_RANK_SQL = KEYED_CTES + _CATEGORY_TOTALS + f"""
SELECT category, sales_events, total_quantity, CAST(revenue_cents AS DOUBLE) / 100 AS total_revenue,
  average_event_value,
  CASE WHEN grand_cents <> 0 THEN
    CAST({_half_up_int('revenue_cents * 10000', 'grand_cents')} AS DOUBLE) / 100 END AS revenue_contribution_percent,
  CAST(rank() OVER (ORDER BY revenue_cents DESC) AS INTEGER) AS revenue_rank
FROM category_totals, grand
"""

CONTRIBUTION_CHECK_SQL = KEYED_CTES + _CATEGORY_TOTALS + """
SELECT CASE WHEN max(grand_cents) <> 0 THEN round(sum(CAST(revenue_cents AS DOUBLE) * 100 / grand_cents), 2) END
  AS total_contribution_percent
FROM category_totals, grand
"""

PROMOTION_SHARE_IN_CATEGORY_SQL = KEYED_CTES + f"""
, cells AS (
  SELECT category, promotion_flag, count(*) AS sales_events, CAST(sum(quantity) AS BIGINT) AS total_quantity,
    {money_total(_DISC2, 2)} AS total_discount,
    CAST({_half_up_int(f'CAST(sum({_FP2}) * 100 AS HUGEINT)', '1')} AS HUGEINT) AS revenue_cents
  FROM typed GROUP BY category, promotion_flag
), with_total AS (
  SELECT *, sum(revenue_cents) OVER (PARTITION BY category) AS category_cents FROM cells
)
SELECT category, promotion_flag, sales_events, total_quantity, total_discount,
  CAST(revenue_cents AS DOUBLE) / 100 AS total_revenue,
  CASE WHEN category_cents <> 0 THEN
    CAST({_half_up_int('revenue_cents * 10000', 'category_cents')} AS DOUBLE) / 100 END AS category_revenue_percent
FROM with_total
"""

PROMOTION_VALUE_COMPARISON_SQL = KEYED_CTES + f"""
, sides AS (
  SELECT category,
    {_half_up_int(f"CAST(sum({_FP2}) FILTER (WHERE promotion_flag = 'Y') * 100 AS HUGEINT)",
                  f"count({_FP2}) FILTER (WHERE promotion_flag = 'Y')")} AS promo_cents,
    {_half_up_int(f"CAST(sum({_FP2}) FILTER (WHERE promotion_flag = 'N') * 100 AS HUGEINT)",
                  f"count({_FP2}) FILTER (WHERE promotion_flag = 'N')")} AS regular_cents,
    CAST(coalesce(sum(quantity) FILTER (WHERE promotion_flag = 'Y'), 0) AS BIGINT) AS promotional_quantity,
    CAST(coalesce(sum(quantity) FILTER (WHERE promotion_flag = 'N'), 0) AS BIGINT) AS non_promotional_quantity
  FROM typed GROUP BY category
)
SELECT category, CAST(promo_cents AS DOUBLE) / 100 AS promotional_average_value,
  CAST(regular_cents AS DOUBLE) / 100 AS non_promotional_average_value,
  promotional_quantity, non_promotional_quantity,
  CAST(promo_cents - regular_cents AS DOUBLE) / 100 AS average_value_difference
FROM sides
"""

PROMOTED_CATEGORY_RANK_SQL = KEYED_CTES + f"""
, promoted AS (
  SELECT category, count(*) AS promotional_sales_events, CAST(sum(quantity) AS BIGINT) AS promotional_quantity,
    {money_total(_DISC2, 2)} AS total_discount,
    CAST({_half_up_int(f'CAST(sum({_FP2}) * 100 AS HUGEINT)', '1')} AS HUGEINT) AS revenue_cents,
    {money_mean(_FP2, 2)} AS average_promotional_event_value
  FROM typed WHERE promotion_flag = 'Y' GROUP BY category
)
SELECT category, promotional_sales_events, promotional_quantity, total_discount,
  CAST(revenue_cents AS DOUBLE) / 100 AS promotional_revenue, average_promotional_event_value,
  CAST(rank() OVER (ORDER BY revenue_cents DESC) AS INTEGER) AS promotional_revenue_rank
FROM promoted
"""

# --- Statistics over the transaction extract ---------------------------------

_EXTRACT = KEYED_CTES + """
, extract AS (
  SELECT transaction_id, store_id, store_region, loyalty_flag, payment_type, total_quantity, distinct_products,
    CAST(transaction_value AS DOUBLE) AS transaction_value
  FROM txn
)
"""

TRANSACTION_EXTRACT_SQL = _EXTRACT + "SELECT * FROM extract"

DESCRIBE_NUMERIC_SQL = _EXTRACT + " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std,
  CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50,
  quantile_cont({c}, 0.75) AS p75, CAST(max({c}) AS DOUBLE) AS max FROM extract"""
    for c in ("transaction_value", "total_quantity", "distinct_products")
)

VALUE_SUMMARY_SQL = _EXTRACT + """
SELECT count(transaction_value) AS count, avg(transaction_value) AS mean,
  quantile_cont(transaction_value, 0.5) AS median, stddev_samp(transaction_value) AS standard_deviation,
  min(transaction_value) AS minimum, max(transaction_value) AS maximum,
  quantile_cont(transaction_value, 0.25) AS q1, quantile_cont(transaction_value, 0.75) AS q3,
  quantile_cont(transaction_value, 0.75) - quantile_cont(transaction_value, 0.25) AS iqr
FROM extract
"""

_FENCES = """
, fences AS (
  SELECT quantile_cont(transaction_value, 0.25) AS q1, quantile_cont(transaction_value, 0.75) AS q3 FROM extract
), bounds AS (
  SELECT q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound FROM fences
)
"""

IQR_OUTLIERS_SQL = _EXTRACT + _FENCES + """
SELECT e.* FROM extract e, bounds b
WHERE e.transaction_value < b.lower_bound OR e.transaction_value > b.upper_bound
"""

IQR_SUMMARY_SQL = _EXTRACT + _FENCES + """
SELECT any_value(q1) AS q1, any_value(q3) AS q3, any_value(iqr) AS iqr, any_value(lower_bound) AS lower_bound,
  any_value(upper_bound) AS upper_bound,
  count(*) FILTER (WHERE transaction_value < lower_bound OR transaction_value > upper_bound) AS outlier_count,
  CASE WHEN count(*) > 0 THEN
    count(*) FILTER (WHERE transaction_value < lower_bound OR transaction_value > upper_bound) * 100.0 / count(*)
  END AS outlier_percentage
FROM extract, bounds
"""

TOP_OUTLIERS_SQL = _EXTRACT + _FENCES + """
SELECT transaction_id, store_id, store_region, total_quantity, distinct_products, transaction_value
FROM extract e, bounds b
WHERE e.transaction_value < b.lower_bound OR e.transaction_value > b.upper_bound
ORDER BY transaction_value DESC, transaction_id, store_id, payment_type, loyalty_flag LIMIT 10
"""

# --- The batch pipeline ------------------------------------------------------

_AMOUNTS = ("unit_price", "discount_amount", "final_price")

_CLEAN_SELECT = ",\n  ".join(
    [_ptrim(f) + f" AS {f}" for f in EVENT_FIELDS[:10]]
    + ["TRY_CAST(quantity AS INTEGER) AS quantity"]
    + [f"TRY_CAST({a} AS DOUBLE) AS {a}" for a in _AMOUNTS]
    + ["promotion_flag", "promotion_id", "payment_type", "loyalty_flag"]
)

_CLEAN_WHERE = " AND ".join(
    ["event_id IS NOT NULL", "event_id <> 'event_id'"]
    + [f"coalesce({_ptrim(f)} <> '', false)" for f in ("transaction_id", "store_id", "product_id")]
    + [f"coalesce(regexp_matches(event_timestamp, '{PADDED_SHAPE}'), false)"]
    + [f"coalesce(regexp_matches(quantity, '{DIGITS_PATTERN}'), false)"]
    + [f"coalesce(regexp_matches({a}, '{PLAIN_DECIMAL_PATTERN}'), false)" for a in _AMOUNTS]
)

def _clean_ctes(source: str) -> str:
    return f"""
WITH clean AS (
  SELECT * FROM (
    SELECT {_CLEAN_SELECT}
    FROM {source}
    WHERE {_CLEAN_WHERE}
  ) WHERE coalesce(quantity > 0 AND unit_price >= 0 AND discount_amount >= 0 AND final_price >= 0, false)
), transformed AS (
  SELECT *,
    CAST(hour(ts) AS INTEGER) AS hour_of_day, dayname(ts) AS day_of_week, CAST(month(ts) AS INTEGER) AS month,
    CASE WHEN ts IS NULL THEN NULL WHEN isodow(ts) IN (6, 7) THEN 'Y' ELSE 'N' END AS weekend_indicator,
    quantity * unit_price - discount_amount AS net_sales,
    CASE WHEN quantity * unit_price > 0 THEN discount_amount / (quantity * unit_price) * 100 ELSE 0.0 END
      AS discount_percentage,
    CASE WHEN promotion_flag IS NULL THEN NULL WHEN promotion_flag = 'Y' THEN 'Promotional'
      ELSE 'Non-Promotional' END AS promotion_status
  FROM (SELECT *, {_time('event_timestamp')} AS ts FROM clean)
)
"""


CLEAN_CTES = _clean_ctes("retail_events")

CLEAN_EVENTS_SQL = CLEAN_CTES + "SELECT * FROM clean"
TRANSFORM_EVENTS_SQL = CLEAN_CTES + "SELECT * EXCLUDE (ts) FROM transformed"

STORE_SALES_SQL = CLEAN_CTES + """
SELECT store_id, store_city, sum(net_sales) AS total_sales, avg(net_sales) AS average_sales,
  count(DISTINCT transaction_id) AS transaction_count, CAST(sum(quantity) AS BIGINT) AS quantity_sold,
  max(net_sales) AS max_event_sales, min(net_sales) AS min_event_sales
FROM transformed GROUP BY store_id, store_city
"""

PRODUCT_SALES_SQL = CLEAN_CTES + """
SELECT product_id, product_name, category, CAST(sum(quantity) AS BIGINT) AS total_quantity,
  sum(net_sales) AS total_revenue, avg(unit_price) AS average_selling_price, count(event_id) AS event_count,
  max(unit_price) AS max_selling_price, min(unit_price) AS min_selling_price
FROM transformed GROUP BY product_id, product_name, category
"""

CATEGORY_SALES_SQL = CLEAN_CTES + """
SELECT category, sum(net_sales) AS total_sales, CAST(sum(quantity) AS BIGINT) AS quantity_sold,
  avg(discount_amount) AS average_discount, avg(discount_percentage) AS average_discount_percentage,
  max(discount_amount) AS max_discount, min(discount_amount) AS min_discount
FROM transformed GROUP BY category
"""

PROMOTION_ANALYSIS_SQL = CLEAN_CTES + """
SELECT promotion_status, sum(net_sales) AS total_sales, CAST(sum(quantity) AS BIGINT) AS quantity_sold,
  avg(unit_price) AS average_selling_price, avg(discount_amount) AS average_discount, count(event_id) AS event_count
FROM transformed GROUP BY promotion_status
"""

HIGHEST_DISCOUNTS_SQL = CLEAN_CTES + """
SELECT event_id, product_id, product_name, category, discount_amount, discount_percentage, net_sales, promotion_status
FROM transformed WHERE discount_amount > 0
ORDER BY discount_amount DESC, discount_percentage DESC, event_id NULLS FIRST, product_id NULLS FIRST,
  net_sales NULLS FIRST, promotion_status NULLS FIRST
LIMIT 10
"""

PROMOTION_COVERAGE_SQL = CLEAN_CTES + """
, used AS (
  SELECT promotion_id, count(event_id) AS n FROM transformed
  WHERE promotion_id IS NOT NULL AND promotion_id <> '' GROUP BY promotion_id
), defined AS (SELECT promotion_id, count(*) AS n FROM promotions GROUP BY promotion_id)
SELECT coalesce(u.promotion_id, d.promotion_id) AS promotion_id, coalesce(u.n, 0) AS retail_event_count,
  coalesce(d.n, 0) AS promotion_reference_count
FROM used u FULL OUTER JOIN defined d ON u.promotion_id = d.promotion_id
"""

ENRICH_EVENTS_SQL = CLEAN_CTES + """
SELECT t.* EXCLUDE (ts),
  s.store_city AS reference_store_city, s.province AS reference_province, s.store_region AS reference_store_region,
  p.product_name AS catalog_product_name, p.category AS catalog_category,
  CAST(p.base_unit_price AS DOUBLE) AS base_unit_price,
  m.promotion_name, m.start_date AS promotion_start_date, m.end_date AS promotion_end_date,
  CAST(m.discount_rate AS DOUBLE) AS promotion_discount_rate
FROM transformed t
LEFT JOIN stores s ON t.store_id = s.store_id
LEFT JOIN products p ON t.product_id = p.product_id
LEFT JOIN promotions m ON t.promotion_id = m.promotion_id
"""

# --- Profiling and quality of the raw feed -----------------------------------

SOURCE_PROFILE_SQL = f"""
SELECT count(*) AS total_events, count(DISTINCT transaction_id) AS unique_transactions,
  count(DISTINCT store_id) AS unique_stores, count(DISTINCT product_id) AS unique_products,
  (SELECT count(*) FROM stores) AS store_rows, (SELECT count(*) FROM products) AS product_rows,
  (SELECT count(*) FROM promotions) AS promotion_rows,
  min({_time(_utrim('event_timestamp'), SPACE_OR_T_SEPARATED)}) AS earliest_timestamp,
  max({_time(_utrim('event_timestamp'), SPACE_OR_T_SEPARATED)}) AS latest_timestamp
FROM retail_events
"""

DISTINCT_VALUES_SQL = """
SELECT DISTINCT 'category' AS "column", category AS value FROM retail_events WHERE category IS NOT NULL
UNION
SELECT DISTINCT 'store_region', store_region FROM retail_events WHERE store_region IS NOT NULL
"""

QUALITY_SUMMARY_SQL = f"""
SELECT count(*) AS total_events, count(DISTINCT transaction_id) AS unique_transactions,
  count(*) - count(DISTINCT event_id) - (CASE WHEN count(*) > count(event_id) THEN 1 ELSE 0 END)
    AS duplicate_event_ids,
  count(*) FILTER (WHERE {_time('event_timestamp')} IS NULL) AS invalid_timestamps,
  count(*) FILTER (WHERE NOT ({_finite(_utrim('quantity'))} AND coalesce({_positive(_utrim('quantity'))}, false)))
    AS invalid_quantities,
  count(*) FILTER (WHERE NOT ({_finite(_utrim('unit_price'))}
    AND NOT coalesce({_negative(_utrim('unit_price'))}, false))) AS invalid_unit_prices,
  count(*) FILTER (WHERE NOT ({_finite(_utrim('final_price'))}
    AND NOT coalesce({_negative(_utrim('final_price'))}, false))) AS invalid_final_prices,
  count(*) FILTER (WHERE store_id IS NULL OR store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL))
    AS unknown_stores,
  count(*) FILTER (WHERE product_id IS NULL
    OR product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)) AS unknown_products
FROM retail_events
"""

UNKNOWN_REFERENCES_SQL = f"""
SELECT 'store' AS reference, id, count(*) AS line_count
FROM (SELECT {_utrim('store_id')} AS id FROM retail_events)
WHERE id IS NOT NULL AND id <> '' AND id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL)
GROUP BY id
UNION ALL
SELECT 'product', id, count(*)
FROM (SELECT {_utrim('product_id')} AS id FROM retail_events)
WHERE id IS NOT NULL AND id <> '' AND id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
GROUP BY id
"""

DUPLICATE_EVENT_IDS_SQL = """
SELECT event_id, count(*) AS line_count, count(DISTINCT source_file) AS file_count
FROM retail_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) >= 2
"""

_AUDIT_TRIMMED = ", ".join(f"{_utrim(f)} AS t_{f}" for f in EVENT_FIELDS)


def _audit_reasons() -> str:
    parts = [
        f"CASE WHEN {_blank('t_' + f)} THEN 'Missing required field: {f}' END"
        for f in ("event_id", "transaction_id", "store_id", "product_id", "event_timestamp")
    ]
    parts.append(
        "CASE WHEN NOT " + _blank("t_event_timestamp")
        + f" AND ({_time('t_event_timestamp', SPACE_OR_T_SEPARATED)}) IS NULL THEN 'Invalid timestamp' END"
    )
    for name, invalid, sign, test in (
        ("quantity", "Invalid quantity", "Quantity must be positive", "NOT " + _positive("t_quantity")),
        ("unit_price", "Invalid unit price", "Unit price cannot be negative", _negative("t_unit_price")),
        ("final_price", "Invalid final price", "Final price cannot be negative", _negative("t_final_price")),
    ):
        v = "t_" + name
        parts.append(f"CASE WHEN NOT {_blank(v)} AND NOT {_finite(v)} THEN '{invalid}' END")
        parts.append(f"CASE WHEN {_finite(v)} AND {test} THEN '{sign}' END")
    parts.append(
        "CASE WHEN t_store_id IS NULL OR t_store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL) "
        "THEN 'Unknown store' END"
    )
    parts.append(
        "CASE WHEN t_product_id IS NULL OR t_product_id NOT IN "
        "(SELECT product_id FROM products WHERE product_id IS NOT NULL) THEN 'Unknown product' END"
    )
    return "concat_ws('; ', " + ", ".join(parts) + ")"


REJECTED_RECORDS_SQL = f"""
SELECT event_id, 'REJECTED' AS validation_status, rejection_reason FROM (
  SELECT event_id, {_audit_reasons()} AS rejection_reason
  FROM (SELECT event_id, {_AUDIT_TRIMMED} FROM retail_events)
) WHERE rejection_reason <> ''
"""

# --- Raw CSV lines -----------------------------------------------------------

_SPLIT = "string_split(regexp_replace(line, '\\r\\z', ''), ',')"
READ_EVENT_LINES_SQL = (
    "SELECT source_file, line_number, "
    + ", ".join(f"nullif(parts[{i + 1}], '') AS {f}" for i, f in enumerate(EVENT_FIELDS))
    + f" FROM (SELECT source_file, line_number, {_SPLIT} AS parts FROM event_lines)"
    + " WHERE parts[1] IS NOT NULL AND parts[1] <> '' AND regexp_replace(parts[1], '\\A\ufeff', '') <> 'event_id'"
)

# --- Rankings, runs, lookups and profiles -----------------------------------


def _wrap(sql: str, tail: str) -> str:
    return f"SELECT * FROM ({sql}) {tail}"


TOP_STORES_SQL = _wrap(STORE_SALES_SQL, "ORDER BY total_sales DESC, store_id NULLS FIRST, store_city NULLS FIRST LIMIT 10")
TOP_PRODUCTS_SQL = _wrap(
    PRODUCT_SALES_SQL,
    "ORDER BY total_revenue DESC, product_id NULLS FIRST, product_name NULLS FIRST, category NULLS FIRST LIMIT 10",
)
BOTTOM_PRODUCTS_SQL = _wrap(
    PRODUCT_SALES_SQL,
    "ORDER BY total_revenue ASC, product_id NULLS FIRST, product_name NULLS FIRST, category NULLS FIRST LIMIT 10",
)
TOP_CATEGORIES_SQL = _wrap(CATEGORY_SALES_SQL, "ORDER BY total_sales DESC, category NULLS FIRST LIMIT 10")

_STAGE_SQL = {
    "clean_events": CLEAN_EVENTS_SQL,
    "transform_events": TRANSFORM_EVENTS_SQL,
    "store_sales": STORE_SALES_SQL,
    "product_sales": PRODUCT_SALES_SQL,
    "category_sales": CATEGORY_SALES_SQL,
    "promotion_analysis": PROMOTION_ANALYSIS_SQL,
    "top_stores": TOP_STORES_SQL,
    "top_products": TOP_PRODUCTS_SQL,
    "bottom_products": BOTTOM_PRODUCTS_SQL,
    "highest_discounts": HIGHEST_DISCOUNTS_SQL,
    "top_categories": TOP_CATEGORIES_SQL,
    "promotion_coverage": PROMOTION_COVERAGE_SQL,
    "enrich_events": ENRICH_EVENTS_SQL,
}

ETL_RUN_SQL = "SELECT 'raw' AS stage, count(*) AS row_count FROM retail_events\n" + "".join(
    f"UNION ALL SELECT '{stage}', count(*) FROM ({sql})\n" for stage, sql in _STAGE_SQL.items()
)

_EXPORTS = {
    "clean": CLEAN_EVENTS_SQL,
    "transformed": TRANSFORM_EVENTS_SQL,
    "store": "SELECT * FROM stores",
    "product": "SELECT * FROM products",
    "promotion": "SELECT * FROM promotions",
    "joined": ENRICH_EVENTS_SQL,
}

EXPORT_DATASETS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS dataset, count(*) AS processed, count(*) AS exported, true AS matches FROM ({sql})"
    for name, sql in _EXPORTS.items()
)

_PICKED = "(SELECT * FROM keyed WHERE row_key = (SELECT max(row_key) FROM keyed))"

KEYED_GET_SQL = KEYED_CTES + f"SELECT * FROM {_PICKED}"
STORE_PREFIX_SCAN_SQL = KEYED_CTES + f"""
SELECT row_key, event_timestamp, transaction_id, product_name, final_price FROM keyed
WHERE starts_with(row_key, (SELECT store_id FROM {_PICKED}) || '#') ORDER BY row_key LIMIT 5
"""
TRANSACTION_LOOKUP_SQL = KEYED_CTES + f"""
SELECT row_key, transaction_id, event_timestamp, product_name, quantity, final_price FROM keyed
WHERE transaction_id = (SELECT transaction_id FROM {_PICKED}) ORDER BY row_key
"""
PRODUCT_LOOKUP_SQL = KEYED_CTES + f"""
SELECT row_key, product_id, product_name, store_id, event_timestamp, quantity, final_price FROM keyed
WHERE product_id = (SELECT product_id FROM {_PICKED}) ORDER BY row_key LIMIT 5
"""

CLEAN_EVENT_LINES_SQL = _clean_ctes(f"({READ_EVENT_LINES_SQL})") + "SELECT * FROM clean"

COERCE_NUMERIC_SQL = _EXTRACT + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count({c}) AS non_null, count(*) - count({c}) AS missing FROM extract"
    for c in ("transaction_value", "total_quantity", "distinct_products")
)

_RAW_COLUMNS = [(f, "string") for f in EVENT_FIELDS] + [("source_file", "string"), ("line_number", "bigint")]
COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", '{t}' AS data_type, count({c}) AS non_null, count(*) - count({c}) AS missing "
    "FROM retail_events"
    for c, t in _RAW_COLUMNS
)


LATE_ARRIVALS_SQL = f"""
SELECT store_id, delivery_date, count(*) AS total_lines, count(*) FILTER (WHERE lag_days >= 2) AS late_lines,
  CAST(max(lag_days) AS INTEGER) AS max_lag_days
FROM (
  SELECT store_id, delivery_date, date_diff('day', sale_date, delivery_date) AS lag_days FROM (
    SELECT {_utrim('store_id')} AS store_id,
      TRY_CAST(regexp_extract('/' || source_file, '/([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/', 1) AS DATE) AS delivery_date,
      CAST({_time(_utrim('event_timestamp'))} AS DATE) AS sale_date
    FROM retail_events
  ) WHERE delivery_date IS NOT NULL AND sale_date IS NOT NULL
)
GROUP BY store_id, delivery_date
"""


def _edge_label(expr: str) -> str:
    text = f"regexp_replace(regexp_replace(printf('%.3f', round({expr}, 3)), '0+$', ''), '[.]$', '.0')"
    return f"CASE WHEN {expr} < 0 AND round({expr}, 3) = 0 THEN '-0.0' ELSE {text} END"


VALUE_HISTOGRAM_SQL = _EXTRACT + f"""
, bounds AS (
  SELECT min(transaction_value) AS lo, max(transaction_value) AS hi FROM extract
), padded AS (
  SELECT lo, hi, CASE WHEN lo = 0 THEN 0.001 ELSE abs(lo) * 0.001 END AS pad FROM bounds WHERE lo IS NOT NULL
), frame AS (
  SELECT CASE WHEN hi = lo THEN lo - pad ELSE lo END AS base,
    CASE WHEN hi = lo THEN lo + pad ELSE hi END AS top,
    CASE WHEN hi = lo THEN lo - pad ELSE lo - (hi - lo) * 0.001 END AS first_edge
  FROM padded
), edges AS (
  SELECT i, CASE WHEN i = 0 THEN first_edge WHEN i = 15 THEN top ELSE base + i * ((top - base) / 15) END AS edge
  FROM frame, range(0, 16) AS r(i)
), bins AS (
  SELECT a.i + 1 AS bin, a.edge AS low, b.edge AS high FROM edges a JOIN edges b ON b.i = a.i + 1
)
SELECT '(' || {_edge_label('low')} || ', ' || {_edge_label('high')} || ']' AS transaction_value_range,
  (SELECT count(*) FROM extract x WHERE x.transaction_value > low AND x.transaction_value <= high) AS frequency
FROM bins ORDER BY bin
"""


BASKET_CONSISTENCY_SQL = KEYED_CTES + """
SELECT transaction_id, count(*) AS line_count,
  list_sort(list_distinct(list(store_id))) AS store_ids,
  list_sort(list_distinct(list(payment_type))) AS payment_types,
  list_sort(list_distinct(list(loyalty_flag))) AS loyalty_flags,
  list_sort(list_distinct(list(store_city))) AS store_cities,
  list_sort(list_distinct(list(province))) AS provinces,
  list_sort(list_distinct(list(store_region))) AS store_regions
FROM keyed GROUP BY transaction_id
HAVING count(DISTINCT (coalesce(store_id, '?'), coalesce(store_city, '?'), coalesce(province, '?'), coalesce(store_region, '?'),
  coalesce(payment_type, '?'), coalesce(loyalty_flag, '?'))) > 1
"""

PROMOTION_DATE_MISMATCH_SQL = KEYED_CTES + f"""
, promoted AS (
  SELECT row_key, promotion_id, CAST({_time('event_timestamp')} AS DATE) AS sale_date FROM keyed WHERE promotion_id <> ''
), judged AS (
  SELECT l.row_key, l.promotion_id, bool_or(p.promotion_id IS NOT NULL) AS listed,
    bool_or(coalesce(l.sale_date >= TRY_CAST(p.start_date AS DATE) AND l.sale_date <= TRY_CAST(p.end_date AS DATE),
      false)) AS inside
  FROM promoted l LEFT JOIN promotions p ON l.promotion_id = p.promotion_id
  GROUP BY l.row_key, l.promotion_id
)
SELECT promotion_id, bool_or(listed) AS listed, count(*) AS promoted_lines,
  count(*) FILTER (WHERE NOT inside) AS lines_outside_dates
FROM judged GROUP BY promotion_id
"""


DAILY_STORE_REVENUE_SQL = KEYED_CTES + f"""
SELECT store_id, sale_date, count(*) AS sales_events, count(DISTINCT transaction_id) AS total_transactions,
  CAST(sum({_UNITS}) AS BIGINT) AS total_quantity, {money_total(_FP)} AS total_revenue,
  {money_mean(_FP)} AS average_event_value
FROM (SELECT *, CAST({_time('event_timestamp')} AS DATE) AS sale_date FROM keyed)
WHERE sale_date IS NOT NULL
GROUP BY store_id, sale_date
"""


QUERY_SQL: dict[str, str] = {
    "clean_events": CLEAN_EVENTS_SQL,
    "transform_events": TRANSFORM_EVENTS_SQL,
    "enrich_events": ENRICH_EVENTS_SQL,
    "promotion_coverage": PROMOTION_COVERAGE_SQL,
    "store_sales": STORE_SALES_SQL,
    "product_sales": PRODUCT_SALES_SQL,
    "category_sales": CATEGORY_SALES_SQL,
    "promotion_analysis": PROMOTION_ANALYSIS_SQL,
    "highest_discounts": HIGHEST_DISCOUNTS_SQL,
    "read_event_lines": READ_EVENT_LINES_SQL,
    "load_keyed_events": LOAD_KEYED_EVENTS_SQL,
    "apply_event_changes": APPLY_EVENT_CHANGES_SQL,
    "load_summary": LOAD_SUMMARY_SQL,
    "typed_events": TYPED_EVENTS_SQL,
    "keyed_count": KEYED_COUNT_SQL,
    "keyed_scan": KEYED_SCAN_SQL,
    "source_profile": SOURCE_PROFILE_SQL,
    "distinct_values": DISTINCT_VALUES_SQL,
    "quality_summary": QUALITY_SUMMARY_SQL,
    "rejected_records": REJECTED_RECORDS_SQL,
    "unknown_references": UNKNOWN_REFERENCES_SQL,
    "duplicate_event_ids": DUPLICATE_EVENT_IDS_SQL,
    "dataset_counts": DATASET_COUNTS_SQL,
    "revenue_by_store": REVENUE_BY_STORE_SQL,
    "revenue_by_category": REVENUE_BY_CATEGORY_SQL,
    "revenue_by_payment_type": REVENUE_BY_PAYMENT_TYPE_SQL,
    "revenue_by_loyalty": REVENUE_BY_LOYALTY_SQL,
    "promotion_impact": PROMOTION_IMPACT_SQL,
    "top_products_by_revenue": TOP_PRODUCTS_BY_REVENUE_SQL,
    "top_products_by_quantity": TOP_PRODUCTS_BY_QUANTITY_SQL,
    "transaction_summary": TRANSACTION_SUMMARY_SQL,
    "transaction_overview": TRANSACTION_OVERVIEW_SQL,
    "transactions_by_store": TRANSACTIONS_BY_STORE_SQL,
    "regional_performance": REGIONAL_PERFORMANCE_SQL,
    "hourly_activity": HOURLY_ACTIVITY_SQL,
    "weekday_activity": WEEKDAY_ACTIVITY_SQL,
    "busiest_weekdays": BUSIEST_WEEKDAYS_SQL,
    "busiest_hours": BUSIEST_HOURS_SQL,
    "top_transactions": TOP_TRANSACTIONS_SQL,
    "transaction_calendar": TRANSACTION_CALENDAR_SQL,
    "sales_per_store_by_region": SALES_PER_STORE_BY_REGION_SQL,
    "view_consistency": VIEW_CONSISTENCY_SQL,
    "promotion_by_category": PROMOTION_BY_CATEGORY_SQL,
    "promotion_value_comparison": PROMOTION_VALUE_COMPARISON_SQL,
    "regional_revenue_rank": REGIONAL_REVENUE_RANK_SQL,
    "category_contribution": CATEGORY_CONTRIBUTION_SQL,
    "category_revenue_rank": CATEGORY_REVENUE_RANK_SQL,
    "contribution_check": CONTRIBUTION_CHECK_SQL,
    "promotion_share_in_category": PROMOTION_SHARE_IN_CATEGORY_SQL,
    "promoted_category_rank": PROMOTED_CATEGORY_RANK_SQL,
    "store_revenue_rank": STORE_REVENUE_RANK_SQL,
    "store_revenue_deviation": STORE_REVENUE_DEVIATION_SQL,
    "store_rank_in_region": STORE_RANK_IN_REGION_SQL,
    "transaction_extract": TRANSACTION_EXTRACT_SQL,
    "describe_numeric": DESCRIBE_NUMERIC_SQL,
    "value_summary": VALUE_SUMMARY_SQL,
    "iqr_outliers": IQR_OUTLIERS_SQL,
    "iqr_summary": IQR_SUMMARY_SQL,
    "top_outliers": TOP_OUTLIERS_SQL,
    "top_stores": TOP_STORES_SQL,
    "top_products": TOP_PRODUCTS_SQL,
    "bottom_products": BOTTOM_PRODUCTS_SQL,
    "top_categories": TOP_CATEGORIES_SQL,
    "etl_run": ETL_RUN_SQL,
    "export_datasets": EXPORT_DATASETS_SQL,
    "keyed_get": KEYED_GET_SQL,
    "store_prefix_scan": STORE_PREFIX_SCAN_SQL,
    "transaction_lookup": TRANSACTION_LOOKUP_SQL,
    "product_lookup": PRODUCT_LOOKUP_SQL,
    "clean_event_lines": CLEAN_EVENT_LINES_SQL,
    "coerce_numeric": COERCE_NUMERIC_SQL,
    "column_profile": COLUMN_PROFILE_SQL,
    "keyed_load_stream": LOAD_KEYED_EVENTS_SQL,
    "revenue_by_store_stream": REVENUE_BY_STORE_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
    "value_histogram": VALUE_HISTOGRAM_SQL,
    "basket_consistency": BASKET_CONSISTENCY_SQL,
    "promotion_date_mismatch": PROMOTION_DATE_MISMATCH_SQL,
    "daily_store_revenue": DAILY_STORE_REVENUE_SQL,
}
