"""Reports on the lines of deals: plain totals against the sold amount, and products
that are won together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deal_line_reconciliation(deals: DataFrame, lines: DataFrame) -> DataFrame:
    totals = lines.groupBy(F.col("opportunity_id").alias("_deal")).agg(F.count(F.lit(1)).alias("_lines"), F.sum("total_price").alias("_total"))
    total = F.coalesce(F.col("_total").cast("decimal(38,2)"), F.lit(0).cast("decimal(38,2)"))
    return deals.join(totals, F.col("opportunity_id") == F.col("_deal"), "left").select(
        "opportunity_id",
        F.col("amount").alias("deal_amount"),
        F.coalesce("_lines", F.lit(0)).cast("bigint").alias("line_item_count"),
        total.alias("line_total"),
        (F.col("amount") - total).cast("decimal(38,2)").alias("amount_gap"),
    )


def products_sold_together(deals: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """A basket is the set of products of one won deal, so the pairs that a deal adds
    depend on its products, not on its number of lines; they are counted before the
    shuffle."""
    baskets = (lines.where("product_id IS NOT NULL").select("opportunity_id", "product_id").distinct()
               .join(deals.where("is_won"), "opportunity_id", "left_semi"))
    a = baskets.select("opportunity_id", F.col("product_id").alias("product_a"))
    b = baskets.select("opportunity_id", F.col("product_id").alias("product_b"))
    pairs = (a.join(b, "opportunity_id").where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("deals_together")))
    sold = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("deals"))
    names = products.select("product_id", F.col("product_name").alias("name"))
    known = sold.join(names, "product_id", "left")
    for side in ("a", "b"):
        pairs = pairs.join(known.select(*[F.col(c).alias(f"{out}_{side}") for c, out in (("product_id", "product"), ("name", "name"), ("deals", "deals"))]), f"product_{side}")
    all_deals = baskets.select(F.count_distinct("opportunity_id")).scalar()
    return pairs.select(
        "product_a", "product_b", "name_a", "name_b", "deals_together", "deals_a", "deals_b",
        (F.col("deals_together").cast("double") * all_deals / (F.col("deals_a").cast("double") * F.col("deals_b"))).alias("lift"),
    )
