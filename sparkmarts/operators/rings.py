"""Rings of customers who pay from the same accounts or cards."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shared_means(payments: DataFrame) -> DataFrame:
    """One link (``customer``, ``other``) from each user of an account or card to its smallest user.

    Users are counted once per account or card before they meet, and a means of payment with n
    users gives n - 1 links, not a link for every pair. Null and empty ids link nobody.
    """
    means = F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("id")) for kind in ("account_id", "card_id")]))
    users = payments.select("customer_id", means.alias("means")).where("means.id <> ''").distinct()
    smallest = users.groupBy("means").agg(F.min("customer_id").alias("other"))
    return users.join(smallest, "means").where("customer_id <> other").select(F.col("customer_id").alias("customer"), "other").distinct()


def joined_groups(links: DataFrame, save: Callable[[DataFrame, int], DataFrame]) -> DataFrame:
    """(``customer``, ``ring_id``) for every customer with links; ``ring_id`` is the smallest one reachable.

    In each pass every customer sends its neighbours to the smallest of them, first those above it, then
    those below, so that long chains fold in few passes. ``save`` stores the links of a pass, by number.
    """
    def fold(pairs: DataFrame) -> DataFrame:
        low = pairs.groupBy("customer").agg(F.min("other").alias("low")).select("customer", F.least("customer", "low").alias("low"))
        return pairs.join(low, "customer").select("customer", "other", "low")

    current, mark, step = save(links.select(F.greatest("customer", "other").alias("customer"), F.least("customer", "other").alias("other")).distinct(), 0), None, 0
    while (seen := tuple(current.agg(F.count("*"), F.bit_xor(F.xxhash64("customer", "other"))).first())) != mark:
        mark, step = seen, step + 1
        above = fold(current.union(current.select("other", "customer"))).where("other > customer").select(F.col("other").alias("customer"), F.col("low").alias("other")).distinct()
        below = fold(above).select(F.explode(F.array("customer", "other")).alias("customer"), F.col("low").alias("other"))
        current = save(below.where("customer <> other").distinct(), step)
    return current.select("customer", F.col("other").alias("ring_id"))


def customer_rings(payments: DataFrame, groups: DataFrame) -> DataFrame:
    """Each paying customer with its ring's size, distinct payments and frauds. Who shares nothing is a ring of one."""
    members = (payments.select("customer_id").distinct().join(groups.withColumnRenamed("customer", "customer_id"), "customer_id", "left")
               .withColumn("ring_id", F.coalesce("ring_id", "customer_id")))
    # Payments are reduced per customer first, so that a customer with very many rows isn't one task's work.
    paid = payments.groupBy("customer_id", "transaction_id").agg(F.max(F.coalesce(F.col("fraud_label") == 1, F.lit(False))).alias("fraud"))
    totals = (paid.join(members, "customer_id").groupBy("ring_id", "transaction_id").agg(F.max("fraud").alias("fraud"))
              .groupBy("ring_id").agg(F.count("*").alias("ring_payments"), F.count_if("fraud").alias("ring_frauds")))
    sizes = members.groupBy("ring_id").agg(F.count("*").alias("ring_customers"))
    return members.join(sizes, "ring_id").join(totals, "ring_id").select("customer_id", "ring_id", "ring_customers", "ring_payments", "ring_frauds")
