"""The report-model queries and the raw sales audit restated in DuckDB SQL
over the raw tables, as an independent check of the Spark jobs.

Each constant computes what the query of the same name returns; they share
the natural-key staging written once as a CTE.
"""

from __future__ import annotations

# Unicode whitespace as Java's (?U)\s understands it.
_WS = r"[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _trim(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _number(expr: str) -> str:
    text = f"replace(regexp_replace({_trim(expr)}, '[ \\x{{00A0}}]', '', 'g'), ',', '.')"
    return (
        f"(CASE WHEN regexp_full_match({text}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') "
        f"THEN TRY_CAST({text} AS DOUBLE) END)"
    )


def _date(expr: str, fallback: str = "%d/%m/%Y") -> str:
    t = _trim(expr)
    return (
        f"COALESCE(CAST(TRY_STRPTIME({t}, '%Y-%m-%d') AS DATE), "
        f"CAST(TRY_STRPTIME({t}, '%Y-%m-%d %H:%M:%S') AS DATE), CAST(TRY_STRPTIME({t}, '{fallback}') AS DATE))"
    )


NATURAL_FACT_SQL = f"""
WITH base AS (
  SELECT source_file, source_row,
         {_trim('num_cmd')} AS num_cmd, {_trim('client')} AS client, {_trim('adresse')} AS adresse,
         {_trim('code_produit')} AS code_produit, {_trim('produit')} AS produit,
         {_date('date_cmd')} AS date_cmd,
         CAST(round_even({_number('qte')}, 0) AS BIGINT) AS qte,
         {_number('montant_ht')} AS montant_ht, {_number('taxe')} AS taxe, {_number('montant_ttc')} AS montant_ttc
  FROM sales_raw
), derived AS (
  SELECT *,
         split_part(num_cmd, '/', 1) AS typevente_code,
         split_part(client, ' ', 1) AS legal_form,
         CASE WHEN len(list_filter(string_split(client, ' '), lambda x: x <> '')) <= 1 THEN client
              ELSE array_to_string(list_filter(string_split(client, ' '), lambda x: x <> '')[2:], ' ') END AS customer_name,
         list_filter(list_transform(string_split(adresse, ','), lambda x: {_trim('x')}), lambda x: x <> '')[-1] AS wilaya,
         split_part(code_produit, '.', 1) AS product_prefix
  FROM base
), fact AS (
  SELECT d.source_file, d.source_row, d.num_cmd, d.date_cmd, d.typevente_code, d.client, d.legal_form, d.customer_name,
         CASE WHEN d.legal_form IS NOT NULL OR d.customer_name IS NOT NULL
              THEN coalesce(d.legal_form, '') || '|' || coalesce(d.customer_name, '') END AS customer_key,
         d.adresse, d.wilaya, d.code_produit, d.product_prefix, d.produit, m.category, d.qte,
         d.montant_ht, d.taxe, d.montant_ttc,
         CAST(year(d.date_cmd) AS BIGINT) AS year, CAST(month(d.date_cmd) AS BIGINT) AS month_no,
         strftime(d.date_cmd, '%Y-%m') AS year_month
  FROM derived d
  LEFT JOIN (SELECT {_trim('product_prefix')} AS p, {_trim('category')} AS category FROM category_map) m
         ON m.p = d.product_prefix
)"""

# Full French month names of the report calendar, January to December.
_FRENCH_MONTHS = "['janvier', 'février', 'mars', 'avril', 'mai', 'juin', 'juillet', 'août', 'septembre', 'octobre', 'novembre', 'décembre']"

CALENDAR_SQL = f"""{NATURAL_FACT_SQL},
calendar AS (
  SELECT CAST(d AS DATE) AS date FROM (SELECT min(date_cmd) lo, max(date_cmd) hi FROM fact WHERE date_cmd IS NOT NULL) b,
         generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS g(d)
)"""

STAGE_SALES_NATURAL_SQL = f"{NATURAL_FACT_SQL} SELECT * FROM fact"

DIM_CALENDAR_SQL = f"""{CALENDAR_SQL}
SELECT date, CAST(year(date) AS BIGINT) AS year, CAST(month(date) AS BIGINT) AS month_no,
       {_FRENCH_MONTHS}[month(date)] AS month_name, strftime(date, '%Y-%m') AS year_month
FROM calendar"""

DIM_PRODUCT_NATURAL_SQL = f"""{NATURAL_FACT_SQL}
SELECT DISTINCT code_produit, produit, product_prefix, category FROM fact
WHERE code_produit IS NOT NULL AND {_trim('code_produit')} <> ''"""

DIM_CUSTOMER_NATURAL_SQL = f"""{NATURAL_FACT_SQL}
SELECT DISTINCT customer_key, legal_form, customer_name FROM fact
WHERE customer_key IS NOT NULL AND {_trim('customer_key')} <> ''"""

DIM_TYPEVENTE_NATURAL_SQL = f"""{NATURAL_FACT_SQL}
SELECT c.typevente_code, coalesce(m.label, 'Unknown') AS typevente_label
FROM (SELECT DISTINCT typevente_code FROM fact) c
LEFT JOIN (SELECT {_trim('typevente_code')} AS code, {_trim('typevente_label')} AS label FROM typevente_map) m
       ON m.code = c.typevente_code"""

DIM_WILAYA_UNION_SQL = f"""{NATURAL_FACT_SQL}
SELECT DISTINCT wilaya FROM (
  SELECT {_trim('wilaya')} AS wilaya FROM wilaya_map UNION ALL SELECT wilaya FROM fact
) WHERE wilaya IS NOT NULL AND wilaya <> ''"""

REPORT_REGION_CATEGORY_MATRIX_SQL = f"""{NATURAL_FACT_SQL}
SELECT wilaya, category, sum(montant_ht) AS ca_ht FROM fact GROUP BY wilaya, category"""

CATEGORY_RANK_BY_MONTH_SQL = f"""{NATURAL_FACT_SQL}
SELECT year_month, category, ca_ht,
       CAST(dense_rank() OVER (PARTITION BY year_month ORDER BY ca_ht DESC NULLS LAST) AS BIGINT) AS rank
FROM (SELECT year_month, category, sum(montant_ht) AS ca_ht FROM fact WHERE year_month IS NOT NULL GROUP BY ALL)"""

REPORT_HIERARCHY_SQL = f"""{NATURAL_FACT_SQL}
SELECT 'calendar' AS hierarchy, CAST(2 - grouping(l1) - grouping(l2) AS BIGINT) AS depth, l1 AS level1, l2 AS level2,
       sum(montant_ht) AS ca_ht, sum(montant_ttc) AS ca_ttc
FROM (SELECT CAST(year AS VARCHAR) AS l1, year_month AS l2, montant_ht, montant_ttc FROM fact) GROUP BY ROLLUP (l1, l2)
UNION ALL
SELECT 'product', CAST(2 - grouping(l1) - grouping(l2) AS BIGINT), l1, l2, sum(montant_ht), sum(montant_ttc)
FROM (SELECT category AS l1, code_produit AS l2, montant_ht, montant_ttc FROM fact) GROUP BY ROLLUP (l1, l2)"""

_MONTHLY = """
months AS (SELECT DISTINCT CAST(year(date) AS BIGINT) AS year, CAST(month(date) AS BIGINT) AS month_no,
                  strftime(date, '%Y-%m') AS year_month FROM calendar),
sums AS (SELECT year, month_no, sum(montant_ht) AS ca_ht FROM fact WHERE year IS NOT NULL GROUP BY year, month_no),
monthly AS (SELECT m.year, m.month_no, m.year_month, s.ca_ht FROM months m LEFT JOIN sums s USING (year, month_no))"""

REVENUE_YTD_SQL = f"""{CALENDAR_SQL}, {_MONTHLY}
SELECT year, month_no, year_month, ca_ht,
       sum(ca_ht) OVER (PARTITION BY year ORDER BY month_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ca_ht_ytd
FROM monthly"""

REVENUE_LAST_YEAR_SQL = f"""{CALENDAR_SQL}, {_MONTHLY}
SELECT a.year, a.month_no, a.year_month, a.ca_ht, b.ca_ht AS ca_ht_ly
FROM monthly a LEFT JOIN monthly b ON b.year = a.year - 1 AND b.month_no = a.month_no"""

REVENUE_YOY_SQL = f"""{CALENDAR_SQL}, {_MONTHLY}
SELECT a.year, a.month_no, a.year_month, a.ca_ht, b.ca_ht AS ca_ht_ly,
       CASE WHEN b.ca_ht IS NOT NULL AND b.ca_ht <> 0 THEN (coalesce(a.ca_ht, 0) - b.ca_ht) / b.ca_ht END AS yoy_pct
FROM monthly a LEFT JOIN monthly b ON b.year = a.year - 1 AND b.month_no = a.month_no"""

REPORT_MEASURES_SQL = f"""{NATURAL_FACT_SQL},
labels AS ({DIM_TYPEVENTE_NATURAL_SQL.split(NATURAL_FACT_SQL, 1)[1]}),
lines AS (SELECT f.*, l.typevente_label FROM fact f LEFT JOIN labels l ON l.typevente_code IS NOT DISTINCT FROM f.typevente_code)
SELECT CASE grouping(year_month, typevente_label, category, code_produit, legal_form, customer_key, wilaya)
         WHEN 127 THEN 'total' WHEN 63 THEN 'month' WHEN 31 THEN 'month_type' WHEN 111 THEN 'category'
         WHEN 119 THEN 'product' WHEN 123 THEN 'legal_form' WHEN 125 THEN 'customer' WHEN 126 THEN 'wilaya'
         WHEN 62 THEN 'month_wilaya' END AS grain,
       year_month, typevente_label, category, code_produit, legal_form, customer_key, wilaya,
       sum(montant_ht) AS ca_ht, sum(taxe) AS taxe, sum(montant_ttc) AS ca_ttc, CAST(sum(qte) AS DOUBLE) AS quantites
FROM lines
GROUP BY GROUPING SETS ((), (year_month), (year_month, typevente_label), (category), (code_produit), (legal_form),
                        (customer_key), (wilaya), (year_month, wilaya))"""

REVENUE_DENSE_RANK_SQL = f"""{NATURAL_FACT_SQL},
members AS (
  SELECT 'product' AS entity, code_produit AS member_key, min(produit) AS name FROM fact
   WHERE code_produit IS NOT NULL AND {_trim('code_produit')} <> '' GROUP BY code_produit
  UNION ALL
  SELECT 'customer', customer_key, min(customer_name) FROM fact
   WHERE customer_key IS NOT NULL AND {_trim('customer_key')} <> '' GROUP BY customer_key
  UNION ALL
  SELECT 'wilaya', w, w FROM (SELECT DISTINCT wilaya AS w FROM (
     SELECT {_trim('wilaya')} AS wilaya FROM wilaya_map UNION ALL SELECT wilaya FROM fact) WHERE wilaya IS NOT NULL AND wilaya <> '')
),
sums AS (
  SELECT 'product' AS entity, code_produit AS member_key, sum(montant_ht) AS ca_ht FROM fact WHERE code_produit IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'customer', customer_key, sum(montant_ht) FROM fact WHERE customer_key IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'wilaya', wilaya, sum(montant_ht) FROM fact WHERE wilaya IS NOT NULL GROUP BY 2
),
ranked AS (
  SELECT m.entity, m.member_key, m.name, s.ca_ht,
         CAST(dense_rank() OVER (PARTITION BY m.entity ORDER BY s.ca_ht DESC NULLS LAST) AS BIGINT) AS rank
  FROM members m LEFT JOIN sums s USING (entity, member_key)
)
SELECT * FROM ranked WHERE rank <= 10"""

RAW_SALES_AUDIT_SQL = f"""
WITH mapped AS (SELECT DISTINCT {_trim('product_prefix')} AS p FROM category_map WHERE product_prefix IS NOT NULL),
a AS (
  SELECT {_date('date_cmd', '%m/%d/%Y')} AS d, {_number('qte')} AS q,
         abs({_number('montant_ttc')} - ({_number('montant_ht')} + {_number('taxe')})) AS gap,
         code_produit, {_trim("split_part(code_produit, '.', 1)")} AS prefix
  FROM sales_raw
),
flags AS (
  SELECT coalesce(gap > 0.01, false) AS bad_ttc, d IS NULL AS bad_date, (q IS NULL OR q <= 0) AS bad_qty,
         (code_produit IS NULL OR prefix NOT IN (SELECT p FROM mapped)) AS bad_prefix
  FROM a
),
counts AS (
  SELECT count(*) FILTER (WHERE bad_ttc) c1, count(*) FILTER (WHERE bad_date) c2,
         count(*) FILTER (WHERE bad_qty) c3, count(*) FILTER (WHERE bad_prefix) c4 FROM flags
)
SELECT 'MontantTTC ~= MontantHT + Taxe' AS "check", CASE WHEN c1 = 0 THEN 'PASS' ELSE 'FAIL' END AS status, CAST(c1 AS BIGINT) AS failed_rows FROM counts
UNION ALL SELECT 'No null dates', CASE WHEN c2 = 0 THEN 'PASS' ELSE 'FAIL' END, CAST(c2 AS BIGINT) FROM counts
UNION ALL SELECT 'Positive quantities', CASE WHEN c3 = 0 THEN 'PASS' ELSE 'FAIL' END, CAST(c3 AS BIGINT) FROM counts
UNION ALL SELECT 'Category mapping coverage by ProductPrefix', CASE WHEN c4 = 0 THEN 'PASS' ELSE 'FAIL' END, CAST(c4 AS BIGINT) FROM counts"""

# Query name -> the SQL that states its result.
SQL_BY_QUERY = {
    "stage_sales_natural": STAGE_SALES_NATURAL_SQL,
    "dim_calendar": DIM_CALENDAR_SQL,
    "dim_product_natural": DIM_PRODUCT_NATURAL_SQL,
    "dim_customer_natural": DIM_CUSTOMER_NATURAL_SQL,
    "dim_typevente_natural": DIM_TYPEVENTE_NATURAL_SQL,
    "dim_wilaya_union": DIM_WILAYA_UNION_SQL,
    "report_region_category_matrix": REPORT_REGION_CATEGORY_MATRIX_SQL,
    "category_rank_by_month": CATEGORY_RANK_BY_MONTH_SQL,
    "report_hierarchy": REPORT_HIERARCHY_SQL,
    "revenue_ytd": REVENUE_YTD_SQL,
    "revenue_last_year": REVENUE_LAST_YEAR_SQL,
    "revenue_yoy": REVENUE_YOY_SQL,
    "report_measures": REPORT_MEASURES_SQL,
    "revenue_dense_rank": REVENUE_DENSE_RANK_SQL,
    "raw_sales_audit": RAW_SALES_AUDIT_SQL,
}
