"""Warehouse queries restated in DuckDB SQL over the raw tables, as an
independent check of the Spark jobs: staging, lookups, quality reports,
dimensions, facts and the sales and purchase analyses built on them.

The staging of each dataset is written once as a CTE and shared.
"""

from __future__ import annotations

from ledgerline.operators.report_model_sql import _WS, _date, _number, _trim


def _collapse(expr: str) -> str:
    return f"regexp_replace({_trim(expr)}, '{_WS}+', ' ', 'g')"


def _fold(expr: str) -> str:
    """Accents removed, non-ASCII dropped, lower case, spaces collapsed."""
    return _collapse(f"lower(regexp_replace(strip_accents({expr}), '[^\\x00-\\x7F]', '', 'g'))")


# Built-in product prefix -> category mapping, then the label defaults.
_DEFAULT_CATEGORIES = "VALUES ('LAP', 'Laptop'), ('PRI', 'Printer'), ('INK', 'Ink/Toner'), ('SCA', 'Scanner')"
_DEFAULT_TYPEVENTE = "VALUES ('SLSD', 'Vente directe'), ('SLSR', 'Vente revendeur'), ('SLSG', 'Vente gros')"
_DEFAULT_TYPEACHAT = "VALUES ('POL', 'Type POL'), ('POI', 'Type POI')"

LOOKUPS_SQL = f"""
categories AS (
  SELECT map_key, arg_max(value, map_row) AS value FROM (
    SELECT col0 AS map_key, col1 AS value, -1 AS map_row FROM ({_DEFAULT_CATEGORIES})
    UNION ALL
    SELECT coalesce(upper({_trim('product_prefix')}), ''),
           CASE WHEN coalesce({_trim('category')}, '') = '' THEN 'Unknown' ELSE {_trim('category')} END, map_row
    FROM category_map) WHERE map_key <> '' GROUP BY map_key
),
regions AS (
  SELECT map_key, arg_max(value, map_row) AS value FROM (
    SELECT {_collapse('wilaya')} AS value, {_fold(_collapse('wilaya'))} AS map_key, map_row FROM wilaya_map
  ) WHERE value IS NOT NULL AND value <> '' AND map_key <> '' GROUP BY map_key
)"""


def _party(expr: str, form_col: str, name_col: str) -> str:
    party = f"coalesce({_collapse(expr)}, '')"
    first = f"upper(split_part({party}, ' ', 1))"
    is_form = f"({party} <> '' AND {first} IN ('SARL', 'EURL', 'SNC'))"
    name = f"CASE WHEN {is_form} THEN {_trim(f'substr({party}, length({first}) + 1)')} ELSE {party} END"
    return (
        f"CASE WHEN {is_form} THEN {first} ELSE 'UNKNOWN' END AS {form_col}, "
        f"CASE WHEN {name} = '' THEN 'UNKNOWN' ELSE {name} END AS {name_col}"
    )


def _order_parts(ref: str, code_col: str) -> str:
    after = _trim(f"substr({ref}, strpos({ref}, '/') + 1)")
    return (
        f"CASE WHEN {ref} <> '' THEN upper({_trim(f'split_part({ref}, chr(47), 1)')}) END AS {code_col}, "
        f"CASE WHEN strpos({ref}, '/') > 0 AND {after} <> '' THEN {after} END AS order_number_optional"
    )


_CALENDAR = """CAST(year(date_cmd) AS BIGINT) AS year, CAST(month(date_cmd) AS BIGINT) AS month_no,
  monthname(date_cmd) AS month_name, strftime(date_cmd, '%Y-%m') AS year_month,
  CAST(strftime(date_cmd, '%Y%m%d') AS BIGINT) AS date_key"""

STAGED_SALES_SQL = f"""
WITH {LOOKUPS_SQL.strip()},
s0 AS (
  SELECT source_file, source_row,
    coalesce({_trim('num_cmd')}, '') AS raw_num_cmd, {_date('date_cmd')} AS date_cmd,
    coalesce({_trim('client')}, '') AS client_raw, coalesce({_trim('adresse')}, '') AS address,
    coalesce({_trim('code_produit')}, '') AS product_code, coalesce({_trim('produit')}, '') AS product_name,
    {_number('qte')} AS qty, {_number('montant_ht')} AS amount_ht, {_number('taxe')} AS tax_amount,
    {_number('montant_ttc')} AS amount_ttc
  FROM sales_raw
),
s1 AS (
  SELECT *, {_order_parts('raw_num_cmd', 'typevente_code')}, {_party('client_raw', 'legal_form', 'customer_name')},
    CASE WHEN {_collapse("string_split(address, ',')[-1]")} = '' THEN 'UNKNOWN'
         ELSE {_collapse("string_split(address, ',')[-1]")} END AS region,
    CASE WHEN product_code <> '' THEN upper({_trim("split_part(product_code, '.', 1)")}) END AS product_prefix
  FROM s0
  WHERE NOT (raw_num_cmd = '' AND client_raw = '' AND address = '' AND product_code = '' AND product_name = ''
             AND date_cmd IS NULL AND qty IS NULL AND amount_ht IS NULL AND tax_amount IS NULL AND amount_ttc IS NULL)
),
staged_sales AS (
  SELECT s1.source_file, s1.source_row, raw_num_cmd, date_cmd, client_raw, address, product_code, product_name,
    qty, amount_ht, tax_amount, amount_ttc, typevente_code, order_number_optional, legal_form, customer_name,
    coalesce(r.value, s1.region) AS wilaya, product_prefix, coalesce(c.value, 'Unknown') AS category, {_CALENDAR}
  FROM s1
  LEFT JOIN regions r ON s1.region <> 'UNKNOWN' AND r.map_key = {_fold('s1.region')}
  LEFT JOIN categories c ON c.map_key = s1.product_prefix
)"""

STAGED_PURCHASES_SQL = f"""
WITH {LOOKUPS_SQL.strip()},
p0 AS (
  SELECT source_file, source_row,
    coalesce({_trim('num_cmd')}, '') AS raw_num_cmd, {_date('date_cmd')} AS date_cmd,
    coalesce({_trim('fournisseur')}, '') AS supplier_raw,
    coalesce({_trim('code_produit')}, '') AS product_code, coalesce({_trim('produit')}, '') AS product_name,
    {_number('qty')} AS qty, {_number('montant_ht')} AS amount_ht, {_number('taxe')} AS tax_amount,
    {_number('montant_ttc')} AS amount_ttc
  FROM purchases_raw
),
p1 AS (
  SELECT *, {_order_parts('raw_num_cmd', 'typeachat_code')}, {_party('supplier_raw', 'supplier_legal_form', 'supplier_name')},
    CASE WHEN product_code <> '' THEN upper({_trim("split_part(product_code, '.', 1)")}) END AS product_prefix
  FROM p0
  WHERE NOT (raw_num_cmd = '' AND supplier_raw = '' AND product_code = '' AND product_name = ''
             AND date_cmd IS NULL AND qty IS NULL AND amount_ht IS NULL AND tax_amount IS NULL AND amount_ttc IS NULL)
),
staged_purchases AS (
  SELECT p1.source_file, p1.source_row, raw_num_cmd, date_cmd, supplier_raw, product_code, product_name,
    qty, amount_ht, tax_amount, amount_ttc, typeachat_code, order_number_optional, supplier_legal_form, supplier_name,
    product_prefix, coalesce(c.value, 'Unknown') AS category, {_CALENDAR}
  FROM p1 LEFT JOIN categories c ON c.map_key = p1.product_prefix
),
flagged AS (
  SELECT *, date_cmd IS NULL AS invalid_date, (qty IS NULL OR qty <= 0) AS invalid_qty,
    (amount_ht IS NULL OR tax_amount IS NULL OR amount_ttc IS NULL) AS invalid_amount,
    coalesce(abs(amount_ttc - (amount_ht + tax_amount)) > 0.01, false) AS invalid_ttc_equation
  FROM staged_purchases
),
model_purchases AS (
  SELECT * EXCLUDE (invalid_date, invalid_qty, invalid_amount, invalid_ttc_equation) FROM flagged
  WHERE NOT (invalid_date OR invalid_qty OR invalid_amount OR invalid_ttc_equation)
)"""

STAGE_SALES_SQL = f"{STAGED_SALES_SQL} SELECT * FROM staged_sales"
STAGE_PURCHASES_SQL = f"{STAGED_PURCHASES_SQL} SELECT * FROM staged_purchases"
PURCHASES_QUARANTINE_SQL = f"""{STAGED_PURCHASES_SQL}
SELECT * FROM flagged WHERE invalid_date OR invalid_qty OR invalid_amount OR invalid_ttc_equation"""

QA_SALES_REPORT_SQL = f"""{STAGED_SALES_SQL},
c AS (SELECT
  count(*) FILTER (WHERE amount_ht IS NULL OR tax_amount IS NULL OR amount_ttc IS NULL) AS c1,
  count(*) FILTER (WHERE qty IS NULL OR qty <= 0) AS c2,
  count(*) FILTER (WHERE date_cmd IS NULL) AS c3,
  count(*) FILTER (WHERE coalesce(abs(amount_ttc - (amount_ht + tax_amount)) > 0.01, false)) AS c4,
  count(*) FILTER (WHERE category = 'Unknown') AS c5 FROM staged_sales)
SELECT 'Numeric parsing for amounts' AS "check", 'ERROR' AS severity, CASE WHEN c1 = 0 THEN 'PASS' ELSE 'FAIL' END AS status, CAST(c1 AS BIGINT) AS failed_rows FROM c
UNION ALL SELECT 'qty > 0', 'ERROR', CASE WHEN c2 = 0 THEN 'PASS' ELSE 'FAIL' END, CAST(c2 AS BIGINT) FROM c
UNION ALL SELECT 'date_cmd non-null', 'ERROR', CASE WHEN c3 = 0 THEN 'PASS' ELSE 'FAIL' END, CAST(c3 AS BIGINT) FROM c
UNION ALL SELECT 'amount_ttc ~= amount_ht + tax_amount', 'ERROR', CASE WHEN c4 = 0 THEN 'PASS' ELSE 'FAIL' END, CAST(c4 AS BIGINT) FROM c
UNION ALL SELECT 'Missing category mappings', 'WARN', CASE WHEN c5 = 0 THEN 'PASS' ELSE 'WARN' END, CAST(c5 AS BIGINT) FROM c"""

UNMAPPED_PREFIXES_SQL = f"""{STAGED_SALES_SQL}
SELECT DISTINCT 'sales' AS dataset, product_prefix FROM staged_sales WHERE category = 'Unknown' AND product_prefix IS NOT NULL"""

PREPARE_MAPPINGS_CATEGORY_SQL = f"WITH {LOOKUPS_SQL.strip()} SELECT 'category' AS mapping, map_key, value FROM categories"

# Dimensions over staged sales and model purchases, lines numbered in source order.
_MODEL = f"""{STAGED_PURCHASES_SQL.replace('WITH ' + LOOKUPS_SQL.strip() + ',', '')},
sales_lines AS (SELECT *, row_number() OVER (ORDER BY source_file, source_row) AS salesline_id FROM staged_sales),
purchase_lines AS (SELECT *, row_number() OVER (ORDER BY source_file, source_row) AS purchaseline_id FROM model_purchases)"""

MODEL_SQL = f"{STAGED_SALES_SQL},{_MODEL}"

_DIM_DATE = """
SELECT CAST(row_number() OVER (ORDER BY date) AS BIGINT) AS date_id, date, CAST(year(date) AS BIGINT) AS year,
  CAST(month(date) AS BIGINT) AS month_no, monthname(date) AS month_name, strftime(date, '%Y-%m') AS year_month,
  'Q' || CAST(quarter(date) AS VARCHAR) AS quarter
FROM (SELECT DISTINCT date_cmd AS date FROM (SELECT date_cmd FROM sales_lines UNION ALL SELECT date_cmd FROM purchase_lines)
      WHERE date_cmd IS NOT NULL)"""

_PRODUCT_LINES = f"""
  SELECT product_code, {_trim('product_name')} AS product_name, {_trim('product_prefix')} AS product_prefix,
         {_trim('category')} AS category, 0 AS src, salesline_id AS line FROM sales_lines
  UNION ALL
  SELECT product_code, {_trim('product_name')}, {_trim('product_prefix')}, {_trim('category')}, 1, purchaseline_id FROM purchase_lines"""

_DIM_PRODUCT = """
SELECT CAST(row_number() OVER (ORDER BY product_code COLLATE "C") AS BIGINT) AS product_id, * FROM (
  SELECT product_code,
    coalesce(arg_min(product_name, (src, line)) FILTER (WHERE coalesce(product_name, '') <> ''), 'UNKNOWN') AS product_name,
    coalesce(arg_min(product_prefix, (src, line)) FILTER (WHERE coalesce(product_prefix, '') <> ''), 'UNKNOWN') AS product_prefix,
    coalesce(arg_min(category, (src, line)) FILTER (WHERE coalesce(category, '') <> '' AND lower(category) <> 'unknown'),
             arg_min(category, (src, line)) FILTER (WHERE coalesce(category, '') <> ''), 'Unknown') AS category
  FROM product_lines WHERE product_code <> '' GROUP BY product_code)"""

_DIM_CUSTOMER = """
SELECT CAST(row_number() OVER (ORDER BY customer_name COLLATE "C", legal_form COLLATE "C", wilaya COLLATE "C", first) AS BIGINT) AS customer_id,
  customer_name, legal_form, wilaya, address AS address_optional
FROM (SELECT customer_name, legal_form, wilaya, address, min(salesline_id) AS first FROM sales_lines GROUP BY ALL)"""

_DIM_SUPPLIER = """
SELECT CAST(row_number() OVER (ORDER BY supplier_name COLLATE "C", supplier_legal_form COLLATE "C") AS BIGINT) AS supplier_id,
  supplier_name, supplier_legal_form
FROM (SELECT DISTINCT supplier_name, supplier_legal_form FROM purchase_lines)"""

_DIM_WILAYA = f"""
SELECT CAST(row_number() OVER (ORDER BY wilaya_name COLLATE "C") AS BIGINT) AS wilaya_id, wilaya_name
FROM (SELECT DISTINCT {_trim('wilaya')} AS wilaya_name FROM sales_lines) WHERE wilaya_name IS NOT NULL AND wilaya_name <> ''"""


def _labels(table: str, code: str, label: str) -> str:
    return f"""
  SELECT map_key, arg_max(value, map_row) AS value FROM (
    SELECT coalesce(upper({_trim(code)}), '') AS map_key, coalesce({_trim(label)}, '') AS value, map_row FROM {table}
  ) WHERE map_key <> '' GROUP BY map_key"""


def _type_dim(lines: str, code: str, labels: str, defaults: str, id_col: str, label_col: str) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY c.code COLLATE "C") AS BIGINT) AS {id_col}, c.code AS {code},
  coalesce(l.value, d.value, c.code) AS {label_col}
FROM (SELECT DISTINCT upper({_trim(code)}) AS code FROM {lines}) c
LEFT JOIN {labels} l ON l.map_key = c.code
LEFT JOIN (SELECT col0 AS map_key, col1 AS value FROM ({defaults})) d ON d.map_key = c.code
WHERE c.code IS NOT NULL AND c.code <> ''"""


_DIM_TYPEVENTE = _type_dim("sales_lines", "typevente_code", "tv_labels", _DEFAULT_TYPEVENTE, "typevente_id", "typevente_label_optional")
_DIM_TYPEACHAT = _type_dim("purchase_lines", "typeachat_code", "ta_labels", _DEFAULT_TYPEACHAT, "typeachat_id", "typeachat_label")

DIMS_CTE = f"""
dim_date AS ({_DIM_DATE}),
product_lines AS ({_PRODUCT_LINES}),
dim_product AS ({_DIM_PRODUCT}),
dim_customer AS ({_DIM_CUSTOMER}),
dim_supplier AS ({_DIM_SUPPLIER}),
dim_wilaya AS ({_DIM_WILAYA}),
tv_labels AS ({_labels('typevente_map', 'typevente_code', 'typevente_label')}),
ta_labels AS ({_labels('typeachat_map', 'typeachat_code', 'typeachat_label')}),
dim_typevente AS ({_DIM_TYPEVENTE}),
dim_typeachat AS ({_DIM_TYPEACHAT})"""

MODEL_DIMS_SQL = f"{MODEL_SQL},{DIMS_CTE}"

DIM_DATE_SQL = f"{MODEL_DIMS_SQL} SELECT * FROM dim_date"
DIM_PRODUCT_SQL = f"{MODEL_DIMS_SQL} SELECT * FROM dim_product"
DIM_CUSTOMER_SQL = f"{MODEL_DIMS_SQL} SELECT * FROM dim_customer"
DIM_SUPPLIER_SQL = f"{MODEL_DIMS_SQL} SELECT * FROM dim_supplier"
DIM_WILAYA_SQL = f"{MODEL_DIMS_SQL} SELECT * FROM dim_wilaya"
DIM_TYPEVENTE_SQL = f"{MODEL_DIMS_SQL} SELECT * FROM dim_typevente"
DIM_TYPEACHAT_SQL = f"{MODEL_DIMS_SQL} SELECT * FROM dim_typeachat"


FACT_SALESLINE_SQL = f"""{MODEL_DIMS_SQL}
SELECT CAST(s.salesline_id AS BIGINT) AS salesline_id, d.date_id, p.product_id, c.customer_id, t.typevente_id, w.wilaya_id,
  s.qty, s.amount_ht, s.tax_amount, s.amount_ttc, s.order_number_optional, s.raw_num_cmd AS raw_num_cmd_optional
FROM sales_lines s
LEFT JOIN dim_date d ON d.date = s.date_cmd
LEFT JOIN dim_product p ON p.product_code = s.product_code
LEFT JOIN dim_customer c ON c.customer_name = s.customer_name AND c.legal_form = s.legal_form AND c.wilaya = s.wilaya
                         AND c.address_optional = s.address
LEFT JOIN dim_typevente t ON t.typevente_code = s.typevente_code
LEFT JOIN dim_wilaya w ON w.wilaya_name = s.wilaya"""

_SEMANTIC = """
SELECT CAST(s.salesline_id AS BIGINT) AS salesline_id, d.date AS order_date, d.year, d.month_no, d.month_name, d.year_month,
  d.quarter, p.product_code, p.product_name, p.product_prefix, p.category, c.customer_name, c.legal_form,
  c.wilaya AS customer_wilaya, t.typevente_code, t.typevente_label_optional, w.wilaya_name, s.qty, s.amount_ht,
  s.tax_amount, s.amount_ttc, s.order_number_optional, s.raw_num_cmd AS raw_num_cmd_optional
FROM sales_lines s
JOIN dim_date d ON d.date = s.date_cmd
JOIN dim_product p ON p.product_code = s.product_code
JOIN dim_customer c ON c.customer_name = s.customer_name AND c.legal_form = s.legal_form AND c.wilaya = s.wilaya
                    AND c.address_optional = s.address
JOIN dim_typevente t ON t.typevente_code = s.typevente_code
JOIN dim_wilaya w ON w.wilaya_name = s.wilaya"""

SEMANTIC_SALES_SQL = f"{MODEL_DIMS_SQL} {_SEMANTIC}"


def _over_semantic(select: str) -> str:
    return f"{MODEL_DIMS_SQL},\nsemantic AS ({_SEMANTIC})\n{select}"


SALES_KPIS_SQL = _over_semantic(
    "SELECT coalesce(sum(amount_ttc), 0) AS total_ttc, coalesce(sum(amount_ht), 0) AS total_ht, "
    "coalesce(sum(qty), 0) AS total_qty, coalesce(sum(tax_amount), 0) AS total_tax FROM semantic"
)
SALES_MONTHLY_TREND_SQL = _over_semantic(
    "SELECT year_month, coalesce(sum(amount_ttc), 0) AS amount_ttc, coalesce(sum(amount_ht), 0) AS amount_ht "
    "FROM semantic GROUP BY year_month"
)
SALES_CUSTOMER_RANKING_SQL = _over_semantic(
    "SELECT customer_name, value, CAST(row_number() OVER (ORDER BY value DESC, customer_name COLLATE \"C\") AS BIGINT) AS rank "
    "FROM (SELECT customer_name, coalesce(sum(amount_ttc), 0) AS value FROM semantic GROUP BY customer_name) "
    "ORDER BY value DESC, customer_name COLLATE \"C\" LIMIT 10"
)
SALES_TOP_CATEGORY_SQL = _over_semantic(
    "SELECT category, amount_ttc, CASE WHEN sum(amount_ttc) OVER () <> 0 THEN 100.0 * amount_ttc / sum(amount_ttc) OVER () ELSE 0 END AS pct_of_total, "
    "row_number() OVER (ORDER BY amount_ttc DESC, category COLLATE \"C\") = 1 AS is_leader "
    "FROM (SELECT category, coalesce(sum(amount_ttc), 0) AS amount_ttc FROM semantic GROUP BY category)"
)

# Query name -> the SQL that states its result.
SQL_BY_QUERY = {
    "stage_sales": STAGE_SALES_SQL,
    "stage_purchases": STAGE_PURCHASES_SQL,
    "purchases_quarantine": PURCHASES_QUARANTINE_SQL,
    "qa_sales_report": QA_SALES_REPORT_SQL,
    "dim_date": DIM_DATE_SQL,
    "dim_product": DIM_PRODUCT_SQL,
    "dim_customer": DIM_CUSTOMER_SQL,
    "dim_supplier": DIM_SUPPLIER_SQL,
    "dim_wilaya": DIM_WILAYA_SQL,
    "dim_typevente": DIM_TYPEVENTE_SQL,
    "dim_typeachat": DIM_TYPEACHAT_SQL,
    "fact_salesline": FACT_SALESLINE_SQL,
    "semantic_sales": SEMANTIC_SALES_SQL,
    "sales_kpis": SALES_KPIS_SQL,
    "sales_monthly_trend": SALES_MONTHLY_TREND_SQL,
    "sales_customer_ranking": SALES_CUSTOMER_RANKING_SQL,
    "sales_top_category": SALES_TOP_CATEGORY_SQL,
}


_SEMANTIC_PURCHASES = """
SELECT CAST(l.purchaseline_id AS BIGINT) AS purchaseline_id, d.date AS order_date, d.year, d.month_no, d.month_name, d.year_month,
  d.quarter, p.product_code, p.product_name, p.product_prefix, p.category, s.supplier_name, s.supplier_legal_form,
  t.typeachat_code, t.typeachat_label, l.qty, l.amount_ht, l.tax_amount, l.amount_ttc, l.order_number_optional,
  l.raw_num_cmd AS raw_num_cmd_optional
FROM purchase_lines l
JOIN dim_date d ON d.date = l.date_cmd
JOIN dim_product p ON p.product_code = l.product_code
JOIN dim_supplier s ON s.supplier_name = l.supplier_name AND s.supplier_legal_form = l.supplier_legal_form
JOIN dim_typeachat t ON t.typeachat_code = l.typeachat_code"""

SEMANTIC_PURCHASES_SQL = f"{MODEL_DIMS_SQL} {_SEMANTIC_PURCHASES}"


def _over_purchases(select: str) -> str:
    return f"{MODEL_DIMS_SQL},\nsemantic AS ({_SEMANTIC_PURCHASES})\n{select}"


PURCHASES_KPIS_SQL = _over_purchases(
    "SELECT coalesce(sum(amount_ttc), 0) AS total_ttc, coalesce(sum(amount_ht), 0) AS total_ht, "
    "coalesce(sum(qty), 0) AS total_qty, coalesce(sum(tax_amount), 0) AS total_tax FROM semantic"
)
PURCHASES_SUPPLIER_RANKING_SQL = _over_purchases(
    "SELECT supplier_name, amount_ttc, CAST(row_number() OVER (ORDER BY amount_ttc DESC, supplier_name COLLATE \"C\") AS BIGINT) AS rank "
    "FROM (SELECT supplier_name, coalesce(sum(amount_ttc), 0) AS amount_ttc FROM semantic GROUP BY supplier_name) "
    "ORDER BY amount_ttc DESC, supplier_name COLLATE \"C\" LIMIT 10"
)
PURCHASES_MONTHLY_TREND_SQL = _over_purchases(
    "SELECT year_month, coalesce(sum(amount_ttc), 0) AS amount_ttc, coalesce(sum(amount_ht), 0) AS amount_ht, "
    "coalesce(sum(qty), 0) AS qty FROM semantic GROUP BY year_month"
)

SQL_BY_QUERY.update(
    {
        "semantic_purchases": SEMANTIC_PURCHASES_SQL,
        "purchases_kpis": PURCHASES_KPIS_SQL,
        "purchases_supplier_ranking": PURCHASES_SUPPLIER_RANKING_SQL,
        "purchases_monthly_trend": PURCHASES_MONTHLY_TREND_SQL,
    }
)


# Sales and purchase analyses with their default parameters.
SALES_PRODUCTS_SINCE_SQL = _over_semantic(
    "SELECT product_name, category, ca AS \"CA_TTC\", qte AS \"Quantites\", rank, rank <= 10 AS in_top_n FROM ("
    "SELECT *, CAST(row_number() OVER (ORDER BY ca DESC, product_name COLLATE \"C\", category COLLATE \"C\") AS BIGINT) AS rank FROM ("
    "SELECT product_name, category, coalesce(sum(amount_ttc), 0) AS ca, coalesce(sum(qty), 0) AS qte FROM semantic "
    "WHERE order_date >= DATE '2025-02-01' GROUP BY product_name, category))"
)
SALES_PRODUCT_RANKING_SQL = _over_semantic(
    "SELECT product_name, value, CAST(row_number() OVER (ORDER BY value DESC, product_name COLLATE \"C\") AS BIGINT) AS rank FROM ("
    "SELECT product_name, coalesce(sum(amount_ttc), 0) AS value FROM semantic "
    "WHERE year = (SELECT max(year) FROM semantic) GROUP BY product_name) ORDER BY value DESC, product_name COLLATE \"C\" LIMIT 10"
)
SALES_EXPLORE_SQL = _over_semantic(
    "SELECT product_name AS group_value, coalesce(sum(amount_ttc), 0) AS value FROM semantic WHERE product_name IS NOT NULL "
    "GROUP BY product_name ORDER BY value DESC, group_value COLLATE \"C\" LIMIT 20"
)
AGGREGATE_MEASURE_SQL = _over_semantic(
    "SELECT category AS group_value, coalesce(sum(amount_ttc), 0) AS value FROM semantic GROUP BY category"
)
PURCHASES_TOP_CATEGORY_SQL = _over_purchases(
    "SELECT category, amount_ttc, CASE WHEN sum(amount_ttc) OVER () <> 0 THEN 100.0 * amount_ttc / sum(amount_ttc) OVER () ELSE 0 END AS pct_of_total, "
    "row_number() OVER (ORDER BY amount_ttc DESC, category COLLATE \"C\") = 1 AS is_leader "
    "FROM (SELECT category, coalesce(sum(amount_ttc), 0) AS amount_ttc FROM semantic GROUP BY category)"
)
PURCHASES_PRODUCTS_IN_YEAR_SQL = _over_purchases(
    "SELECT product_name, category, cost AS \"Cost_TTC\", q AS \"Qty\", rank, rank <= 15 AS in_top_n FROM ("
    "SELECT *, CAST(row_number() OVER (ORDER BY cost DESC, product_name COLLATE \"C\", category COLLATE \"C\") AS BIGINT) AS rank FROM ("
    "SELECT product_name, category, coalesce(sum(amount_ttc), 0) AS cost, coalesce(sum(qty), 0) AS q FROM semantic "
    "WHERE year = 2024 GROUP BY product_name, category))"
)

SQL_BY_QUERY.update(
    {
        "sales_products_since": SALES_PRODUCTS_SINCE_SQL,
        "sales_product_ranking": SALES_PRODUCT_RANKING_SQL,
        "sales_explore": SALES_EXPLORE_SQL,
        "aggregate_measure": AGGREGATE_MEASURE_SQL,
        "purchases_top_category": PURCHASES_TOP_CATEGORY_SQL,
        "purchases_products_in_year": PURCHASES_PRODUCTS_IN_YEAR_SQL,
    }
)
