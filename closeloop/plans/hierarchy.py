"""Customer families and the sales management chain.

Both follow parent links with :func:`closeloop.operators.graph.walk_to_top`.
The rules differ in one place: an account whose parent is itself has looped
(it revisits itself), while a user who manages themselves is simply the top.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closeloop.operators.graph import totals_below, walk_to_top


def account_ultimate_parent(accounts: DataFrame) -> DataFrame:
    """Per live account: its top-level live parent, the steps to it, and
    whether its parent chain loops. ``accounts`` is the staged (live) table."""
    ids = accounts.select(F.col("account_id").alias("_pid")).distinct()
    links = accounts.select("account_id", "parent_account_id")
    nodes = links.join(ids, links["parent_account_id"] == ids["_pid"], "left").select(
        "account_id", F.col("_pid").alias("next_id")
    )
    walked = walk_to_top(nodes, "account_id", "next_id")
    return walked.select(
        F.col("id").alias("account_id"),
        F.col("top_id").alias("ultimate_parent_id"),
        "depth",
        "in_loop",
    )


def _managers(users: DataFrame) -> DataFrame:
    """``(sf_user_id, next_id)``: each user's manager, NULL for a missing user or oneself."""
    ids = users.select(F.col("sf_user_id").alias("_mid")).distinct()
    links = users.select("sf_user_id", "manager_id")
    return links.join(
        ids, (links["manager_id"] == ids["_mid"]) & (links["manager_id"] != links["sf_user_id"]), "left"
    ).select("sf_user_id", F.col("_mid").alias("next_id"))


def manager_chain(users: DataFrame) -> DataFrame:
    """Per CRM user: the top of their management chain, the steps to it, and
    whether the chain loops (a self-managed user is their own top)."""
    walked = walk_to_top(_managers(users), "sf_user_id", "next_id")
    return walked.select(
        F.col("id").alias("sf_user_id"),
        F.col("top_id").alias("top_manager_id"),
        "depth",
        "in_loop",
    )


def parent_account_bookings(families: DataFrame, accounts: DataFrame, deals: DataFrame) -> DataFrame:
    """Deals rolled up to each top-level parent account. ``families`` is
    :func:`account_ultimate_parent` output; looped accounts count nowhere."""
    fam = families.where(F.col("ultimate_parent_id").isNotNull()).select(
        F.col("account_id").alias("_member"), "ultimate_parent_id"
    )
    members = fam.groupBy("ultimate_parent_id").agg(F.count(F.lit(1)).alias("accounts"))
    d = deals.select("account_id", "amount", "is_won", "is_closed")
    dj = d.join(fam, d["account_id"] == fam["_member"], "inner")
    money = "decimal(38,2)"
    per_parent = dj.groupBy(F.col("ultimate_parent_id").alias("_top")).agg(
        F.count(F.lit(1)).alias("deals"),
        F.count(F.when(F.col("is_won"), F.lit(1))).alias("won_deals"),
        F.sum(F.when(F.col("is_won"), F.col("amount"))).cast(money).alias("won_amount"),
        F.sum(F.when(F.col("is_closed") == F.lit(False), F.col("amount"))).cast(money).alias("open_pipeline"),
    )
    names = accounts.select(F.col("account_id").alias("_aid"), F.col("account_name").alias("parent_name"))
    out = members.join(per_parent, members["ultimate_parent_id"] == per_parent["_top"], "left")
    out = out.join(names, out["ultimate_parent_id"] == names["_aid"], "left")
    zero = F.lit(0).cast(money)
    return out.select(
        "ultimate_parent_id",
        "parent_name",
        F.col("accounts").cast("bigint"),
        F.coalesce("deals", F.lit(0)).cast("bigint").alias("deals"),
        F.coalesce("won_deals", F.lit(0)).cast("bigint").alias("won_deals"),
        F.coalesce("won_amount", zero).alias("won_amount"),
        F.coalesce("open_pipeline", zero).alias("open_pipeline"),
    )


def sales_team_bookings(users: DataFrame, deals: DataFrame) -> DataFrame:
    """Deals of each manager's whole team, the manager included. Deals are summed per
    owner first, so only one row per user takes part in the walk up the hierarchy."""
    money = "decimal(38,2)"
    own = deals.groupBy(F.col("owner_id").alias("id")).agg(
        F.count(F.lit(1)).alias("deals"),
        F.count(F.when(F.col("is_won"), F.lit(1))).alias("won_deals"),
        F.sum(F.when(F.col("is_won"), F.col("amount"))).cast(money).alias("won_amount"),
        F.sum(F.when(~F.col("is_closed"), F.col("amount"))).cast(money).alias("open_pipeline"),
    )
    values = ["deals", "won_deals", "won_amount", "open_pipeline"]
    links = _managers(users).select(F.col("sf_user_id").alias("id"), F.col("next_id").alias("next"))
    nodes = links.join(own, "id", "left").fillna(0, values).withColumn("team_members", F.lit(1).cast("bigint"))
    reports = links.where("next IS NOT NULL").groupBy(F.col("next").alias("id")).agg(F.count(F.lit(1)).alias("direct_reports"))
    names = users.select(F.col("sf_user_id").alias("id"), F.col("full_name").alias("manager_name"))
    return totals_below(nodes, ["team_members", *values]).join(reports, "id").join(names, "id").select(
        F.col("id").alias("manager_id"), "manager_name", "direct_reports", "team_members", "deals", "won_deals",
        F.col("won_amount").cast(money), F.col("open_pipeline").cast(money))
