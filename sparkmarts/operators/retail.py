"""Retail star schema: conform, deduplicate, join, line totals and sales rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmarts.functions.times import iso_week_monday

CUSTOMER_COLUMNS = ["customer_id", "first_name", "last_name", "email", "city", "registration_date"]
SALES_COLUMNS = ["transaction_id", "customer_id", "product_id", "store_id", "quantity", "transaction_date",
                 "first_name", "last_name", "email", "city", "registration_date",
                 "product_name", "category", "price", "store_name", "location", "total_amount"]


def conform_products(products: DataFrame) -> DataFrame:
    """Silver product types: long key, text unchanged, price as double."""
    return products.select(F.col("product_id").cast("long"), "product_name", "category",
                           F.col("price").cast("double").alias("price"))


def conform_stores(stores: DataFrame) -> DataFrame:
    return stores.select(F.col("store_id").cast("long"), "store_name", "location")


def conform_transactions(transactions: DataFrame) -> DataFrame:
    return transactions.select(
        F.col("transaction_id").cast("long"), F.col("customer_id").cast("long"),
        F.col("product_id").cast("long"), F.col("store_id").cast("long"),
        F.col("quantity").cast("int"), F.col("transaction_date").cast("date"))


def dedup_customers(customers: DataFrame) -> DataFrame:
    """One whole landed row per ``customer_id`` (phone dropped); which copy survives is open.

    ``dropDuplicates`` is an aggregate with a map-side partial step, so a
    heavily repeated id is reduced before the shuffle.
    """
    return customers.select(F.col("customer_id").cast("long"), *CUSTOMER_COLUMNS[1:]).dropDuplicates(["customer_id"])


def line_total(df: DataFrame) -> DataFrame:
    """``total_amount`` = quantity x price; null when either is null."""
    return df.withColumn("total_amount", F.col("quantity").cast("double") * F.col("price"))


def star_join(transactions: DataFrame, customers: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Inner equi-joins of transactions to deduplicated customers, products and stores.

    Null or unknown keys drop. Spark picks each join by the measured size of the dimension.
    """
    facts = conform_transactions(transactions)
    cust = dedup_customers(customers)
    prod = conform_products(products)
    store = conform_stores(stores)
    joined = facts.join(cust, "customer_id").join(prod, "product_id").join(store, "store_id")
    return line_total(joined).select(*SALES_COLUMNS)


DAILY_KEYS = ["transaction_date", "product_id", "product_name", "category", "store_id", "store_name", "location"]


def daily_sales(sales: DataFrame) -> DataFrame:
    """Per day, product and store: quantity, sales, distinct transactions, mean line value."""
    return sales.groupBy(*DAILY_KEYS).agg(
        F.sum("quantity").cast("long").alias("total_quantity_sold"),
        F.sum("total_amount").alias("total_sales_amount"),
        F.count_distinct("transaction_id").alias("number_of_transactions"),
        F.avg("total_amount").alias("average_transaction_value"))


def kpis(sales: DataFrame) -> DataFrame:
    """Total sales, distinct transactions, quantity and sales per transaction."""
    agg = sales.agg(F.sum("total_amount").alias("total_sales"),
                    F.count_distinct("transaction_id").alias("transactions"),
                    F.sum("quantity").cast("long").alias("quantity"))
    return agg.withColumn("average_transaction_value",
                          F.when(F.col("transactions") > 0, F.col("total_sales") / F.col("transactions")))


def sales_trend(sales: DataFrame, grains: tuple[str, ...] = ("day", "week", "month")) -> DataFrame:
    """Sales, distinct transactions and quantity per day, ISO week (Monday) and month."""
    starts = {"day": F.col("transaction_date"),
              "week": iso_week_monday(F.col("transaction_date")),
              "month": F.trunc(F.col("transaction_date"), "month")}
    tagged = sales.select("transaction_id", "quantity", "total_amount", F.explode(F.array(*[
        F.struct(F.lit(g).alias("grain"), starts[g].alias("period_start")) for g in grains])).alias("_p"))
    return (tagged.filter(F.col("_p.period_start").isNotNull())
            .groupBy(F.col("_p.grain").alias("grain"), F.col("_p.period_start").alias("period_start"))
            .agg(F.sum("total_amount").alias("total_sales"),
                 F.count_distinct("transaction_id").alias("transactions"),
                 F.sum("quantity").cast("long").alias("quantity")))


def store_sales(sales: DataFrame) -> DataFrame:
    """Sales per store with location subtotals and a grand total (rollup)."""
    agg = sales.rollup("location", "store_id").agg(
        F.sum("total_amount").alias("total_sales"),
        F.count_distinct("transaction_id").alias("transactions"),
        F.max("store_name").alias("_store_name"),
        F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, "store").when(F.col("_gid") == 1, "location").otherwise("total")
    return agg.select(level.alias("level"), "location", "store_id",
                      F.when(F.col("_gid") == 0, F.col("_store_name")).alias("store_name"),
                      "total_sales", "transactions")


def category_share(sales: DataFrame) -> DataFrame:
    """Sales per category and its share of all sales (window over the small aggregate)."""
    agg = sales.groupBy("category").agg(F.sum("total_amount").alias("total_sales"),
                                        F.count_distinct("transaction_id").alias("transactions"))
    total = F.sum("total_sales").over(Window.partitionBy(F.lit(1)))
    return agg.select("category", "total_sales", (F.col("total_sales") / total).alias("share"), "transactions")


def best_sellers(sales: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` products by quantity overall and per category; ties by smaller id."""
    per_product = sales.groupBy("product_id").agg(
        F.first("product_name").alias("product_name"), F.first("category").alias("category"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.sum("total_amount").alias("total_sales"))
    order = [F.col("total_quantity").desc_nulls_last(), F.col("product_id")]
    overall = (per_product.withColumn("rank", F.row_number().over(Window.partitionBy(F.lit(1)).orderBy(*order)))
               .filter(F.col("rank") <= k).withColumn("scope", F.lit("overall"))
               .withColumn("category", F.lit(None).cast("string")))
    by_cat = (per_product.withColumn("rank", F.row_number().over(Window.partitionBy("category").orderBy(*order)))
              .filter(F.col("rank") <= k).withColumn("scope", F.lit("category")))
    cols = ["scope", "category", F.col("rank").cast("int").alias("rank"), "product_id", "product_name",
            "total_quantity", "total_sales"]
    return overall.select(*cols).unionByName(by_cat.select(*cols))


def daily_transactions_approx(sales: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct transactions per store and day, with exact sales."""
    return sales.groupBy("transaction_date", "store_id").agg(
        F.approx_count_distinct("transaction_id", relative_sd).alias("approx_transactions"),
        F.sum("total_amount").alias("total_sales"))


#: What customers are graded by, and the name of the grade.
GRADED = {"last_purchase": "recency_score", "transactions": "frequency_score", "total_sales": "monetary_score"}
GRADES = 5


def customer_purchases(transactions: DataFrame, products: DataFrame, stores: DataFrame, customers: DataFrame) -> DataFrame:
    """Per known customer: last purchase, number of sales rows and exact sales. Keys of the last three are unique."""
    rows = (transactions.join(products.select("product_id", "price"), "product_id")
            .join(stores, "store_id", "left_semi").join(customers, "customer_id", "left_semi"))
    value = F.coalesce(F.col("quantity").cast("decimal(10,0)") * F.col("price").cast("decimal(10,2)"), F.lit(0))
    return rows.groupBy("customer_id").agg(F.max("transaction_date").alias("last_purchase"), F.count("*").alias("transactions"),
                                           F.sum(value).cast("decimal(38,2)").alias("total_sales"))


def segments(customers: DataFrame, total: int) -> DataFrame:
    """Grades and their digits, from the number of customers with a smaller value (``smaller_<measure>``)."""
    grades = [(F.lit(1) + F.floor(F.lit(GRADES) * F.col(f"smaller_{measure}") / F.lit(max(total, 1)))).cast("int").alias(grade)
              for measure, grade in GRADED.items()]
    return customers.select("customer_id", "last_purchase", "transactions", F.col("total_sales").cast("double").alias("total_sales"), *grades).withColumn(
        "segment", F.concat(*[F.col(g).cast("string") for g in GRADED.values()]))


def clean_customers(customers: DataFrame) -> DataFrame:
    """Landed customers with uniform e-mail, phone without spaces and country code, and ISO registration date.

    Dates come as year-month-day or day-month-year; any other text, and days that don't exist, give null.
    """
    given = F.col("registration_date")
    iso = (F.when(given.rlike(r"^\d{4}-\d\d-\d\d\z"), given)
           .when(given.rlike(r"^\d\d-\d\d-\d{4}\z"), F.concat_ws("-", F.substring(given, 7, 4), F.substring(given, 4, 2), F.substring(given, 1, 2))))
    return customers.select(
        "customer_id", "first_name", "last_name", F.lower(F.trim("email")).alias("email"),
        F.regexp_replace(F.replace("phone", F.lit(" "), F.lit("")), r"^\+91", "").alias("phone"), "city",
        F.when(iso.try_cast("date").isNotNull(), iso).alias("registration_date"))
