"""Matching CRM logins and PSA users into people.

The two systems share no key; the only link is the e-mail address, compared
after per-character lower-casing (no trimming). Each side first keeps one
login per address, then the sides are full-outer-joined on it, and CRM logins
without an address are added back unmatched. Both user tables are small
(thousands of rows at the largest scale), but nothing here assumes it: the
per-address choice is a ``min_by`` aggregation, not a window over all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closeloop.functions import numeric as N
from closeloop.functions import rules as R

IDENTITY_COLUMNS = [
    "sf_user_id", "ml_user_id", "full_name", "email", "sf_title", "ml_title",
    "department", "is_active_salesforce", "manager_id", "match_status",
]


def email_key(email: str) -> F.Column:
    """An e-mail address in lower case, character by character: a capital sigma at the
    end of a word becomes the same letter as elsewhere, and a dotted capital I an i."""
    return F.lower(F.translate(email, "\u03a3\u0130", "\u03c3i"))


def _one_crm_login_per_email(crm_users: DataFrame) -> DataFrame:
    # Preference: is_active NULL first, then true, then false; then lowest id.
    active_rank = F.when(F.col("is_active").isNull(), 0).when(F.col("is_active"), 1).otherwise(2)
    chosen = (
        crm_users.where(F.col("email").isNotNull())
        .withColumn("_key", email_key("email"))
        .groupBy("_key")
        .agg(
            F.min_by(
                F.struct("sf_user_id", "full_name", "email", "title", "department", "is_active", "manager_id"),
                F.struct(active_rank.alias("a"), F.col("sf_user_id").alias("i")),
            ).alias("u")
        )
    )
    return chosen.select("_key", "u.*")


def _one_psa_user_per_email(psa_users: DataFrame) -> DataFrame:
    chosen = (
        psa_users.where(F.col("email").isNotNull())
        .withColumn("_key", email_key("email"))
        .groupBy("_key")
        .agg(F.min_by(F.struct("ml_user_id", "full_name", "email", "job_title"), F.col("ml_user_id")).alias("u"))
    )
    return chosen.select(
        F.col("_key").alias("_mkey"),
        F.col("u.ml_user_id").alias("ml_user_id"),
        F.col("u.full_name").alias("ml_full_name"),
        F.col("u.email").alias("ml_email"),
        F.col("u.job_title").alias("ml_title"),
    )


def user_identity_match(crm_users: DataFrame, psa_users: DataFrame) -> DataFrame:
    crm = _one_crm_login_per_email(crm_users)
    psa = _one_psa_user_per_email(psa_users)
    both = crm.join(psa, crm["_key"] == psa["_mkey"], "full")
    matched = both.select(
        "sf_user_id",
        "ml_user_id",
        F.coalesce("full_name", "ml_full_name").alias("full_name"),
        F.coalesce("email", "ml_email").alias("email"),
        F.col("title").alias("sf_title"),
        "ml_title",
        "department",
        F.col("is_active").alias("is_active_salesforce"),
        "manager_id",
        R.match_status(F.col("sf_user_id"), F.col("ml_user_id")).alias("match_status"),
    )
    no_email = crm_users.where(F.col("email").isNull()).select(
        "sf_user_id",
        F.lit(None).cast("bigint").alias("ml_user_id"),
        "full_name",
        "email",
        F.col("title").alias("sf_title"),
        F.lit(None).cast("string").alias("ml_title"),
        "department",
        F.col("is_active").alias("is_active_salesforce"),
        "manager_id",
        F.lit(R.CRM_ONLY).alias("match_status"),
    )
    return matched.unionByName(no_email)


def dim_user(identities: DataFrame, utilization: DataFrame) -> DataFrame:
    u = utilization.select(
        F.col("user_id").alias("_uid"),
        "active_projects", "total_hours", "billable_hours", "utilization_pct",
    )
    out = identities.join(u, identities["ml_user_id"] == u["_uid"], "left")
    zero6 = F.lit(0).cast("decimal(38,6)")
    return out.select(
        *IDENTITY_COLUMNS,
        F.coalesce("active_projects", F.lit(0).cast("bigint")).alias("ml_active_projects"),
        F.coalesce("total_hours", zero6).alias("ml_total_hours"),
        F.coalesce("billable_hours", zero6).alias("ml_billable_hours"),
        F.col("utilization_pct").alias("ml_utilization_pct"),
    )


def identity_match_summary(identities: DataFrame, psa_users: DataFrame, utilization: DataFrame) -> DataFrame:
    """People per match status, plus the live PSA users the match drops
    (no e-mail, or losing the per-address choice) and their hours."""
    spark = identities.sparkSession
    hours = utilization.select(F.col("user_id").alias("_uid"), F.col("total_hours").alias("_h"))
    statuses = spark.createDataFrame(
        [(R.MATCHED, 0), (R.CRM_ONLY, 1), (R.PSA_ONLY, 2), ("Dropped", 3)],
        "match_status string, _order int",
    )
    kept = identities.select("match_status", "ml_user_id")
    kept_ids = kept.where(F.col("ml_user_id").isNotNull()).select(F.col("ml_user_id").alias("_kept"))
    dropped = (
        psa_users.join(kept_ids, psa_users["ml_user_id"] == kept_ids["_kept"], "left_anti")
        .select(F.lit("Dropped").alias("match_status"), "ml_user_id")
    )
    people = kept.unionByName(dropped)
    with_hours = people.join(hours, people["ml_user_id"] == hours["_uid"], "left")
    counts = with_hours.groupBy("match_status").agg(
        F.count(F.lit(1)).alias("people"), F.sum("_h").alias("psa_hours")
    )
    out = statuses.join(counts, "match_status", "left")
    return out.orderBy("_order").select(
        "match_status",
        F.coalesce("people", F.lit(0).cast("bigint")).alias("people"),
        F.coalesce("psa_hours", F.lit(0)).cast("decimal(38,6)").alias("psa_hours"),
    )
