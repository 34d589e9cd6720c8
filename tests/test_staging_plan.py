"""How staging runs: its generated code must stay short enough for the JVM to
compile, and the raw rows are cleaned once, without being kept in memory."""

import re

from pyspark import TaskContext
from pyspark.sql import functions as F

from ledgerline.functions import cleaning
from ledgerline.operators import dimensions, facts, staging
from ledgerline.operators import mappings as maps
from ledgerline.operators.conform import PURCHASE_COLUMNS, SALES_COLUMNS
from ledgerline.plans.warehouse import Warehouse
from ledgerline.session import CODE_LIMIT
from ledgerline.sources.tables import RawInputs

COMPILED_BYTES = 8000  # HotSpot interprets longer methods


def _raw(spark, columns, path):
    # made-up lines: three files whose rows arrive out of order, one of them blank
    rows = [(f"f{i % 3}", 100 - i, *(f"T/{i}" if c == "num_cmd" and i != 7 else None for c in columns)) for i in range(30)]
    schema = "source_file string, source_row long, " + ", ".join(f"{c} string" for c in columns)
    spark.createDataFrame(rows, schema).write.parquet(path)
    return spark.read.parquet(path)


def test_generated_code_can_be_compiled(spark, tmp_path):
    categories, regions = maps.category_lookup(spark, None), maps.region_lookup(spark, None)
    sales = staging.stage_sales(_raw(spark, SALES_COLUMNS, str(tmp_path / "sales")), categories, regions)
    bought = staging.stage_purchases(_raw(spark, PURCHASE_COLUMNS, str(tmp_path / "purchases")), categories)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the final plan is known before it runs
    try:
        for df in (sales, bought):
            plan = df.select("*")._jdf.queryExecution().executedPlan()
            code = spark._jvm.org.apache.spark.sql.execution.debug.package.codegenString(plan)
            sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", code)]
            assert sizes and max(sizes) < COMPILED_BYTES
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def test_lines_are_staged_by_compiled_code(spark, tmp_path):
    limit_in_task = F.pandas_udf(lambda texts: texts.map(lambda _: TaskContext.get().getLocalProperty(CODE_LIMIT)), "string")
    raws = [_raw(spark, columns, str(tmp_path / name)) for name, columns in (("sales", SALES_COLUMNS), ("purchases", PURCHASE_COLUMNS))]
    own = spark.conf.get(CODE_LIMIT)
    raws = [raw.withColumn("num_cmd", limit_in_task("source_file")) for raw in raws]
    wh = Warehouse(spark, RawInputs(*raws, category_map=None, typevente_map=None, typeachat_map=None, wilaya_map=None))
    for lines in (wh.sales_lines, wh.staged_purchases):
        limits = {r[0] for r in lines.select("raw_num_cmd").distinct().collect()}
        assert limits == {str(COMPILED_BYTES)}
    assert spark.conf.get(CODE_LIMIT) == own


def test_raw_lines_are_numbered_first_and_staged_once(spark, tmp_path):
    raw = _raw(spark, SALES_COLUMNS, str(tmp_path / "sales"))
    runs = spark.sparkContext.accumulator(0)

    def count(texts):
        runs.add(len(texts))
        return texts

    seen = F.pandas_udf(count, "string")
    categories, regions = maps.category_lookup(spark, None), maps.region_lookup(spark, None)
    lines = facts.number_lines(
        staging.filled_sales(raw), "salesline_id", stored=True,
        then=lambda rows: staging.type_sales(rows.withColumn("num_cmd", seen("num_cmd")), categories, regions),
    )
    got = lines.orderBy("salesline_id").select("salesline_id", "source_file", "source_row").collect()
    assert lines.columns == [*staging.SALES_STAGED_COLUMNS, "salesline_id"]
    assert [r[0] for r in got] == list(range(1, 30)) and [tuple(r[1:]) for r in got] == sorted(tuple(r[1:]) for r in got)
    assert runs.value == 29


def test_ordinary_text_is_left_alone_and_odd_spaces_are_not(spark):
    cells = ["a", " a", "a ", " é", "é ", "a  b", "a b", "é\tb", "عمر  ب", "", " ", None]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, c string").orderBy("i")
    got = df.select(cleaning.strip_ws("c"), cleaning.collapse_ws("c")).collect()
    assert [r[0] for r in got] == [None if c is None else c.strip() for c in cells]
    assert [r[1] for r in got] == [None if c is None else " ".join(c.split()) for c in cells]


def test_products_are_reduced_before_any_sort(spark):
    schema = "{} long, product_code string, product_name string, product_prefix string, category string"
    # made-up lines: the first usable name and category are not on the first line
    sales = spark.createDataFrame([(1, "A.1", " ", "A", "unknown"), (2, "A.1", "late", "A", "Unknown"), (3, "A.1", "later", "A", "Desk"), (4, "", "x", "y", "z")], schema.format("salesline_id"))
    bought = spark.createDataFrame([(1, "A.1", "bought", "A", "Lamp"), (2, "B.1", None, None, None)], schema.format("purchaseline_id"))
    products = dimensions._products(sales, bought)
    assert sorted(map(tuple, products.collect())) == [("A.1", "late", "A", "Desk"), ("B.1", "UNKNOWN", "UNKNOWN", "Unknown")]
    steps = [line for line in products._jdf.queryExecution().sparkPlan().toString().splitlines() if "Aggregate" in line]
    assert len(steps) == 6 and all("HashAggregate" in line and "min(" in line for line in steps[2:])
