"""The inventory ledger and queries built on it, restated in DuckDB SQL as an
independent check of the Spark jobs.

The ledger is a recursive CTE that steps through each product's events in
sequence, one event per product per iteration, with the same arithmetic in
the same order as the Spark walk, so both give identical doubles.
"""

from __future__ import annotations

from ledgerline.operators.warehouse_sql import MODEL_DIMS_SQL

TOLERANCE = 0.01

_EVENTS = f"""
events AS (
  SELECT product_code, product_name, category, qty, amount_ttc, date_cmd AS date, 'PURCHASE' AS event_type, 1 AS prio,
         purchaseline_id AS line, CAST(NULL AS VARCHAR) AS wilaya_name, CAST(NULL AS BIGINT) AS salesline_id_optional,
         CAST(purchaseline_id AS BIGINT) AS purchaseline_id_optional
  FROM purchase_lines
  UNION ALL
  SELECT product_code, product_name, category, qty, amount_ttc, date_cmd, 'SALE', 2, salesline_id, wilaya,
         CAST(salesline_id AS BIGINT), CAST(NULL AS BIGINT)
  FROM sales_lines
),
numbered AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY product_code ORDER BY date IS NULL, date, prio, line) AS BIGINT) AS event_sequence,
         coalesce(qty, 0.0) AS q
  FROM events
),
priced AS (
  SELECT *, CASE WHEN q > 0 THEN amount_ttc / q END AS price FROM numbered
),
step1 AS (
  SELECT *, concat_ws(';',
      CASE WHEN date IS NULL THEN 'INVALID_DATE' END,
      CASE WHEN q <= 0 THEN CASE WHEN event_type = 'PURCHASE' THEN 'INVALID_PURCHASE_QTY' ELSE 'INVALID_SALE_QTY' END END,
      CASE WHEN price IS NULL THEN CASE WHEN event_type = 'PURCHASE' THEN 'INVALID_PURCHASE_UNIT_PRICE' ELSE 'INVALID_SALE_UNIT_PRICE' END END
    ) AS s1
  FROM priced
),
checked AS (
  SELECT *, CASE WHEN s1 = '' THEN q * price END AS value,
    CASE WHEN s1 <> '' THEN s1
         WHEN amount_ttc IS NOT NULL AND abs(q * price - amount_ttc) > {TOLERANCE}
         THEN CASE WHEN event_type = 'PURCHASE' THEN 'PURCHASE_VALUE_MISMATCH' ELSE 'REVENUE_MISMATCH' END END AS pre_error
  FROM step1
)"""


def _step(qb: str, vb: str, cb: str) -> str:
    """Columns of one event's result given the state before it."""
    accepted_sale = f"(e.pre_error IS NULL AND e.event_type = 'SALE' AND NOT (e.q > {qb} + {TOLERANCE}) AND {cb} IS NOT NULL)"
    accepted_purchase = "(e.pre_error IS NULL AND e.event_type = 'PURCHASE')"
    qa = f"CASE WHEN {accepted_purchase} THEN {qb} + e.q WHEN {accepted_sale} THEN {qb} - e.q ELSE {qb} END"
    va = f"CASE WHEN {accepted_purchase} THEN {vb} + e.value WHEN {accepted_sale} THEN {vb} - e.q * {cb} ELSE {vb} END"
    ca = (
        f"CASE WHEN {accepted_purchase} THEN (CASE WHEN {qb} + e.q > 0 THEN ({vb} + e.value) / ({qb} + e.q) END) ELSE {cb} END"
    )
    err = (
        f"CASE WHEN e.pre_error IS NOT NULL OR e.event_type = 'PURCHASE' THEN NULL "
        f"WHEN e.q > {qb} + {TOLERANCE} THEN 'INSUFFICIENT_STOCK' WHEN {cb} IS NULL THEN 'MISSING_PMP' END"
    )
    cogs = f"CASE WHEN {accepted_sale} THEN e.q * {cb} END"
    return (
        f"e.product_code, e.event_sequence, {qb} AS qb, {vb} AS vb, {cb} AS cb, {qa} AS qa, {va} AS va, {ca} AS ca, "
        f"{err} AS state_err, {cogs} AS cogs, {accepted_sale} AS valid"
    )


_WALK = f"""
walk AS (
  SELECT {_step('CAST(0 AS DOUBLE)', 'CAST(0 AS DOUBLE)', 'CAST(NULL AS DOUBLE)')} FROM checked e WHERE e.event_sequence = 1
  UNION ALL
  SELECT {_step('w.qa', 'w.va', 'w.ca')}
  FROM walk w JOIN checked e ON e.product_code = w.product_code AND e.event_sequence = w.event_sequence + 1
),
ledger AS (
  SELECT CAST(row_number() OVER (ORDER BY p.product_id NULLS LAST, e.product_code, e.event_sequence) AS BIGINT) AS inventory_event_id,
    e.date, CAST(year(e.date) AS BIGINT) AS year, CAST(month(e.date) AS BIGINT) AS month_no, strftime(e.date, '%Y-%m') AS year_month,
    p.product_id, e.product_code, e.product_name, e.category, wd.wilaya_id, e.wilaya_name, e.event_type, e.event_sequence,
    CASE WHEN e.event_type = 'PURCHASE' THEN e.q ELSE 0.0 END AS purchase_qty,
    CASE WHEN e.event_type = 'SALE' THEN e.q ELSE 0.0 END AS sale_qty,
    CASE WHEN e.event_type = 'PURCHASE' THEN e.price END AS purchase_unit_price,
    CASE WHEN e.event_type = 'SALE' THEN e.price END AS sale_unit_price,
    w.cb AS ppm_unit_cost_before, w.ca AS ppm_unit_cost_after, w.qb AS stock_qty_before, w.qa AS stock_qty_after,
    w.vb AS stock_value_before, w.va AS stock_value_after,
    CASE WHEN e.event_type = 'PURCHASE' THEN e.value END AS purchase_value,
    CASE WHEN e.event_type = 'SALE' THEN e.value END AS sale_revenue,
    w.cogs AS cost_of_goods_sold,
    CASE WHEN w.valid THEN e.value - w.cogs END AS gross_margin_value,
    CASE WHEN w.valid AND e.value > 0 THEN (e.value - w.cogs) / e.value END AS gross_margin_pct,
    CASE WHEN w.valid THEN e.value - w.cogs END AS margin_value,
    CASE WHEN w.valid AND e.value > 0 THEN (e.value - w.cogs) / e.value END AS margin_pct,
    coalesce(e.pre_error, w.state_err) AS error_code, w.valid AS valid_for_margin,
    e.salesline_id_optional, e.purchaseline_id_optional
  FROM checked e
  JOIN walk w ON w.product_code = e.product_code AND w.event_sequence = e.event_sequence
  LEFT JOIN dim_product p ON p.product_code = e.product_code
  LEFT JOIN dim_wilaya wd ON wd.wilaya_name = e.wilaya_name
)"""

LEDGER_CTE_SQL = "WITH RECURSIVE " + MODEL_DIMS_SQL.strip()[len("WITH "):] + "," + _EVENTS + "," + _WALK

INVENTORY_LEDGER_SQL = f"{LEDGER_CTE_SQL} SELECT * FROM ledger"

FACT_MARGIN_MONTHLY_SQL = f"""{LEDGER_CTE_SQL},
sums AS (
  SELECT year, month_no, year_month, product_id, category, wilaya_id,
         sum(sale_qty) AS sold_qty, sum(sale_revenue) AS revenue, sum(cost_of_goods_sold) AS cogs
  FROM ledger WHERE event_type = 'SALE' AND coalesce(valid_for_margin, false)
  GROUP BY year, month_no, year_month, product_id, category, wilaya_id
)
SELECT CAST(row_number() OVER (ORDER BY year NULLS LAST, month_no NULLS LAST, product_id NULLS LAST, wilaya_id NULLS LAST, category NULLS LAST) AS BIGINT) AS margin_monthly_id,
  year, month_no, year_month, product_id, category, wilaya_id, sold_qty, revenue, cogs, revenue - cogs AS gross_margin_value,
  CASE WHEN revenue > 0 THEN (revenue - cogs) / revenue END AS gross_margin_pct,
  CASE WHEN sold_qty > 0 THEN revenue / sold_qty END AS avg_sale_unit_price,
  CASE WHEN sold_qty > 0 THEN cogs / sold_qty END AS avg_pmp_unit_cost, revenue AS sold_revenue_ttc
FROM sums"""

LEDGER_ERROR_SUMMARY_SQL = f"""{LEDGER_CTE_SQL}
SELECT error_code, CAST(count(*) AS BIGINT) AS "rows" FROM ledger WHERE error_code IS NOT NULL GROUP BY error_code"""

QA_INVENTORY_REPORT_SQL = f"""{LEDGER_CTE_SQL},
c AS (SELECT
  count(*) FILTER (WHERE event_type = 'SALE' AND coalesce(sale_qty, 0) > coalesce(stock_qty_before, 0) + {TOLERANCE}) AS c1,
  count(*) FILTER (WHERE event_type = 'PURCHASE' AND (purchase_qty IS NULL OR purchase_qty <= 0)) AS c2,
  count(*) FILTER (WHERE event_type = 'SALE' AND (sale_qty IS NULL OR sale_qty <= 0)) AS c3,
  count(*) FILTER (WHERE event_type = 'SALE' AND coalesce(abs(sale_revenue - sale_qty * sale_unit_price) > {TOLERANCE}, false)) AS c4,
  count(*) FILTER (WHERE event_type = 'PURCHASE' AND coalesce(abs(purchase_value - purchase_qty * purchase_unit_price) > {TOLERANCE}, false)) AS c5,
  count(*) FILTER (WHERE event_type = 'SALE' AND NOT coalesce(valid_for_margin, false)) AS c6 FROM ledger)
SELECT 'sale_qty <= stock_qty_before' AS "check", 'ERROR' AS severity, CASE WHEN c1 = 0 THEN 'PASS' ELSE 'FAIL' END AS status, CAST(c1 AS BIGINT) AS failed_rows FROM c
UNION ALL SELECT 'purchase_qty > 0', 'ERROR', CASE WHEN c2 = 0 THEN 'PASS' ELSE 'FAIL' END, CAST(c2 AS BIGINT) FROM c
UNION ALL SELECT 'sale_qty > 0', 'ERROR', CASE WHEN c3 = 0 THEN 'PASS' ELSE 'FAIL' END, CAST(c3 AS BIGINT) FROM c
UNION ALL SELECT 'revenue = sale_unit_price * sale_qty', 'ERROR', CASE WHEN c4 = 0 THEN 'PASS' ELSE 'FAIL' END, CAST(c4 AS BIGINT) FROM c
UNION ALL SELECT 'purchase_value = purchase_unit_price * purchase_qty', 'ERROR', CASE WHEN c5 = 0 THEN 'PASS' ELSE 'FAIL' END, CAST(c5 AS BIGINT) FROM c
UNION ALL SELECT 'Rows excluded from margin calculation', 'WARN', CASE WHEN c6 = 0 THEN 'PASS' ELSE 'WARN' END, CAST(c6 AS BIGINT) FROM c"""

EXCLUDED_SALES_SQL = f"""{LEDGER_CTE_SQL}
SELECT l.inventory_event_id, l.date, l.product_id, l.product_name, l.wilaya_name, l.sale_qty, l.sale_revenue,
       l.ppm_unit_cost_before, l.error_code
FROM ledger l WHERE event_type = 'SALE' AND NOT coalesce(valid_for_margin, false)"""

# Query name -> the SQL that states its result.
SQL_BY_QUERY = {
    "inventory_ledger": INVENTORY_LEDGER_SQL,
    "fact_margin_monthly": FACT_MARGIN_MONTHLY_SQL,
    "ledger_error_summary": LEDGER_ERROR_SUMMARY_SQL,
    "qa_inventory_report": QA_INVENTORY_REPORT_SQL,
    "excluded_sales": EXCLUDED_SALES_SQL,
}


_MARGIN = f"""{FACT_MARGIN_MONTHLY_SQL.split(LEDGER_CTE_SQL + ",", 1)[1].split("SELECT CAST(row_number()", 1)[0]}"""

SEMANTIC_MARGIN_CTE = f"""{LEDGER_CTE_SQL},
{_MARGIN.strip().rstrip(',')},
margin AS (SELECT CAST(row_number() OVER (ORDER BY year NULLS LAST, month_no NULLS LAST, product_id NULLS LAST, wilaya_id NULLS LAST, category NULLS LAST) AS BIGINT) AS margin_monthly_id,
  year, month_no, year_month, product_id, category, wilaya_id, sold_qty, revenue, cogs, revenue - cogs AS gross_margin_value,
  CASE WHEN revenue > 0 THEN (revenue - cogs) / revenue END AS gross_margin_pct,
  CASE WHEN sold_qty > 0 THEN revenue / sold_qty END AS avg_sale_unit_price,
  CASE WHEN sold_qty > 0 THEN cogs / sold_qty END AS avg_pmp_unit_cost, revenue AS sold_revenue_ttc FROM sums),
semantic_margin AS (
  SELECT m.margin_monthly_id, m.year, m.month_no, mn.month_name, m.year_month, m.product_id, p.product_code, p.product_name,
         m.category, m.wilaya_id, w.wilaya_name, m.sold_qty, m.revenue, m.cogs, m.gross_margin_value, m.gross_margin_pct,
         m.avg_sale_unit_price, m.avg_pmp_unit_cost, m.sold_revenue_ttc
  FROM margin m JOIN dim_product p ON p.product_id = m.product_id
  LEFT JOIN dim_wilaya w ON w.wilaya_id = m.wilaya_id
  LEFT JOIN (SELECT DISTINCT year, month_no, month_name FROM dim_date) mn ON mn.year = m.year AND mn.month_no = m.month_no
)"""

SEMANTIC_MARGIN_SQL = f"{SEMANTIC_MARGIN_CTE} SELECT * FROM semantic_margin"

MARGIN_KPIS_SQL = f"""{SEMANTIC_MARGIN_CTE},
t AS (SELECT coalesce(sum(revenue), 0) AS revenue, coalesce(sum(cogs), 0) AS cogs, coalesce(sum(gross_margin_value), 0) AS gm FROM semantic_margin),
l AS (SELECT coalesce(avg(ppm_unit_cost_before) FILTER (WHERE coalesce(valid_for_margin, false)), 0) AS pmp,
             count(*) FILTER (WHERE NOT coalesce(valid_for_margin, false)) AS excluded FROM ledger WHERE event_type = 'SALE')
SELECT revenue, cogs, gm AS gross_margin_value, CASE WHEN revenue <> 0 THEN gm / revenue ELSE 0 END AS gross_margin_pct,
       pmp AS avg_pmp_used, CAST(excluded AS BIGINT) AS excluded_sales FROM t, l"""

MARGIN_BY_CATEGORY_SQL = f"""{SEMANTIC_MARGIN_CTE}
SELECT category, coalesce(sum(revenue), 0) AS revenue, coalesce(sum(cogs), 0) AS cogs, coalesce(sum(gross_margin_value), 0) AS gross_margin_value
FROM semantic_margin WHERE category IS NOT NULL GROUP BY category"""

MARGIN_BY_WILAYA_SQL = f"""{SEMANTIC_MARGIN_CTE}
SELECT wilaya_name, coalesce(sum(revenue), 0) AS revenue, coalesce(sum(gross_margin_value), 0) AS gross_margin_value
FROM semantic_margin WHERE wilaya_name IS NOT NULL GROUP BY wilaya_name"""

SQL_BY_QUERY.update(
    {
        "semantic_margin": SEMANTIC_MARGIN_SQL,
        "margin_kpis": MARGIN_KPIS_SQL,
        "margin_by_category": MARGIN_BY_CATEGORY_SQL,
        "margin_by_wilaya": MARGIN_BY_WILAYA_SQL,
    }
)


MARGIN_PRODUCT_PERFORMANCE_SQL = f"""{SEMANTIC_MARGIN_CTE}
SELECT product_name, category, revenue, cogs, gm AS gross_margin_value, q AS sold_qty,
       CASE WHEN revenue > 0 THEN gm / revenue END AS gross_margin_pct, CASE WHEN q > 0 THEN cogs / q END AS pmp_unit_cost
FROM (SELECT product_name, category, coalesce(sum(revenue), 0) AS revenue, coalesce(sum(cogs), 0) AS cogs,
             coalesce(sum(gross_margin_value), 0) AS gm, coalesce(sum(sold_qty), 0) AS q
      FROM semantic_margin GROUP BY product_name, category)"""

MARGIN_TIME_SERIES_SQL = f"""{SEMANTIC_MARGIN_CTE}
SELECT year_month, CAST(NULL AS VARCHAR) AS group_value, revenue, cogs, gm AS gross_margin_value, q AS sold_qty,
       CASE WHEN revenue > 0 THEN gm / revenue END AS gross_margin_pct
FROM (SELECT year_month, coalesce(sum(revenue), 0) AS revenue, coalesce(sum(cogs), 0) AS cogs,
             coalesce(sum(gross_margin_value), 0) AS gm, coalesce(sum(sold_qty), 0) AS q FROM semantic_margin GROUP BY year_month)"""

AVG_COST_TREND_SQL = f"""{LEDGER_CTE_SQL}
SELECT year_month, avg(ppm_unit_cost_before) AS avg_pmp_before_sale FROM ledger
WHERE event_type = 'SALE' AND coalesce(valid_for_margin, false) GROUP BY year_month"""

LEDGER_SCOPE_KPIS_SQL = f"""{LEDGER_CTE_SQL}
SELECT product_id,
  arg_min_null(stock_qty_before, (date IS NULL, date, event_sequence)) AS opening_stock,
  arg_max_null(stock_qty_after, (date IS NULL, date, event_sequence)) AS closing_stock,
  coalesce(arg_max_null(ppm_unit_cost_after, (date IS NULL, date, event_sequence)), 0) AS closing_unit_cost,
  coalesce(sum(purchase_qty), 0) AS purchased_qty, coalesce(sum(sale_qty), 0) AS sold_qty,
  coalesce(sum(sale_revenue) FILTER (WHERE event_type = 'SALE'), 0) AS revenue,
  coalesce(sum(cost_of_goods_sold) FILTER (WHERE event_type = 'SALE'), 0) AS cogs,
  coalesce(sum(gross_margin_value) FILTER (WHERE event_type = 'SALE'), 0) AS margin,
  CASE WHEN coalesce(sum(sale_revenue) FILTER (WHERE event_type = 'SALE'), 0) > 0
       THEN coalesce(sum(gross_margin_value) FILTER (WHERE event_type = 'SALE'), 0)
            / sum(sale_revenue) FILTER (WHERE event_type = 'SALE') ELSE 0 END AS margin_pct,
  CAST(count(*) FILTER (WHERE error_code IS NOT NULL) AS BIGINT) AS error_rows
FROM ledger GROUP BY product_id"""

LATEST_INVENTORY_STATE_SQL = f"""{LEDGER_CTE_SQL}
SELECT product_name,
  arg_max_null(category, (date IS NOT NULL, date, event_sequence, product_id IS NOT NULL, product_id)) AS category,
  arg_max_null(stock_qty_after, (date IS NOT NULL, date, event_sequence, product_id IS NOT NULL, product_id)) AS stock_qty_after,
  arg_max_null(stock_value_after, (date IS NOT NULL, date, event_sequence, product_id IS NOT NULL, product_id)) AS stock_value_after,
  arg_max_null(ppm_unit_cost_after, (date IS NOT NULL, date, event_sequence, product_id IS NOT NULL, product_id)) AS ppm_unit_cost_after,
  arg_max_null(error_code, (date IS NOT NULL, date, event_sequence, product_id IS NOT NULL, product_id)) AS error_code
FROM ledger GROUP BY product_name"""

SQL_BY_QUERY.update(
    {
        "margin_product_performance": MARGIN_PRODUCT_PERFORMANCE_SQL,
        "margin_time_series": MARGIN_TIME_SERIES_SQL,
        "avg_cost_trend": AVG_COST_TREND_SQL,
        "ledger_scope_kpis": LEDGER_SCOPE_KPIS_SQL,
        "latest_inventory_state": LATEST_INVENTORY_STATE_SQL,
    }
)
