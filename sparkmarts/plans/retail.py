"""Retail jobs over ``retail_transactions``, ``retail_products``, ``retail_stores`` and ``retail_customers``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmarts.operators import quality as q
from sparkmarts.operators import retail as rt
from sparkmarts.operators.ranking import with_smaller_counts
from sparkmarts.session import new_work_dir
from sparkmarts.sinks.files import write_json_arrays
from sparkmarts.sinks.tables import overwrite_table, save_named_table
from sparkmarts.sinks.versions import replace_table
from sparkmarts.sources.tables import read_json_array, read_table

RETAIL_TABLES = ["retail_transactions", "retail_products", "retail_stores", "retail_customers"]


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver sales rows: the fully matched star join with line totals."""
    return rt.star_join(_t(spark, tables_dir, "retail_transactions"), _t(spark, tables_dir, "retail_customers"),
                        _t(spark, tables_dir, "retail_products"), _t(spark, tables_dir, "retail_stores"))


def conform_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product catalog with silver types."""
    return rt.conform_products(_t(spark, tables_dir, "retail_products"))


def dedup_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed customers reduced to one whole row per id."""
    return rt.dedup_customers(_t(spark, tables_dir, "retail_customers"))


def line_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line totals of transactions whose product exists."""
    facts = rt.conform_transactions(_t(spark, tables_dir, "retail_transactions"))
    prod = rt.conform_products(_t(spark, tables_dir, "retail_products"))
    return rt.line_total(facts.join(prod, "product_id")).select("transaction_id", "quantity", "price", "total_amount")


def star_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales(spark, tables_dir)


def retail_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.daily_sales(sales(spark, tables_dir))


def retail_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.kpis(sales(spark, tables_dir))


def retail_sales_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.sales_trend(sales(spark, tables_dir))


def retail_store_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.store_sales(sales(spark, tables_dir))


def retail_category_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.category_share(sales(spark, tables_dir))


def retail_best_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.best_sellers(sales(spark, tables_dir), 10)


def retail_daily_transactions_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.daily_transactions_approx(sales(spark, tables_dir))


PRIMARY_KEYS = [("retail_products", "product_id"), ("retail_stores", "store_id"),
                ("retail_transactions", "transaction_id"), ("retail_customers", "customer_id")]


def check_unique_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null or repeated primary keys per retail table."""
    reports = [q.unique_key_report(_t(spark, tables_dir, t), k, f"{t}.{k}") for t, k in PRIMARY_KEYS]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def check_foreign_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction product and store keys that are missing from their catalogs."""
    facts = _t(spark, tables_dir, "retail_transactions")
    prod = q.foreign_key_report(facts, "product_id", _t(spark, tables_dir, "retail_products"), "product_id",
                                "retail_transactions.product_id")
    store = q.foreign_key_report(facts, "store_id", _t(spark, tables_dir, "retail_stores"), "store_id",
                                 "retail_transactions.store_id")
    return prod.unionByName(store)


def retail_medallion_build(spark: SparkSession, tables_dir: str, silver_table: str = "silver_sales",
                           gold_table: str = "gold_daily_sales") -> DataFrame:
    """Silver sales and gold daily sales as named tables (overwritten on rerun); returns gold."""
    root = new_work_dir(spark, "retail")
    save_named_table(sales(spark, tables_dir), silver_table, f"{root}/silver_sales")
    gold = rt.daily_sales(spark.table(silver_table))
    save_named_table(gold, gold_table, f"{root}/gold_daily_sales")
    return spark.table(gold_table)


def ingest_tables(spark: SparkSession, read, tables: list[str], bronze_root: str) -> DataFrame:
    """Copy source tables into bronze Parquet folders, one per table; returns row counts.

    ``read(name)`` returns a source DataFrame; for a relational source pass a
    ranged JDBC reader (see ``sparkmarts.sources.jdbc.read_ranged``) so
    that each table is read by parallel tasks.
    """
    counts = []
    for name in tables:
        path = f"{bronze_root}/{name}"
        overwrite_table(read(name), path)
        counts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("table"), "rows", F.lit(path).alias("path")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def retail_source_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze copies of the four retail source tables, with their row counts."""
    root = new_work_dir(spark, "retail-bronze")
    return ingest_tables(spark, lambda name: _t(spark, tables_dir, name), RETAIL_TABLES, root)


def retail_customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers graded 1 to 5 by how recently, how often and for how much they buy."""
    root = new_work_dir(spark, "customer-segments")
    known = [_t(spark, tables_dir, t).select(k).distinct() for t, k in PRIMARY_KEYS if t in ("retail_stores", "retail_customers")]
    customers = rt.customer_purchases(_t(spark, tables_dir, "retail_transactions"), _t(spark, tables_dir, "retail_products"), *known)
    customers.write.parquet(f"{root}/customers")
    graded = spark.read.parquet(f"{root}/customers")
    total = graded.count()
    for measure in rt.GRADED:
        graded = with_smaller_counts(graded, measure, f"{root}/{measure}")
    return rt.segments(graded, total)


def retail_customer_quality(spark: SparkSession, tables_dir: str, dimension: str | None = None) -> DataFrame:
    """Every landed customer row with clean contact data; one whole row per id becomes the customer dimension."""
    clean = rt.clean_customers(_t(spark, tables_dir, "retail_customers"))
    replace_table(clean.dropDuplicates(["customer_id"]), dimension or new_work_dir(spark, "customer-dimension"))
    return clean


def retail_customer_json_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customers exported as JSON array files and read back as typed rows."""
    customers, export = _t(spark, tables_dir, "retail_customers"), new_work_dir(spark, "customers-json")
    write_json_arrays(customers, export)
    return read_json_array(spark, export, customers.schema)
