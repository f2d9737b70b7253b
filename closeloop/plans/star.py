"""The star schema as one object: raw tables in, every layer out.

``Star`` builds each layer lazily from the raw tables and remembers the
DataFrame, so a query that needs the fact and a dimension composes both from
the same staging plans. Nothing is computed until an action runs; Catalyst
then prunes every column the caller does not use down to the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closeloop.plans import identity, marts, rollups, staging
from closeloop.sources.raw import RawTables


def resolve_as_of(as_of: dt.date | str | None) -> dt.date:
    """The as-of date of a build: the given date, or today (the build date)."""
    if as_of is None:
        return dt.date.today()
    if isinstance(as_of, str):
        return dt.date.fromisoformat(as_of)
    return as_of


class Star:
    def __init__(self, raw: RawTables, as_of: dt.date | str | None = None):
        self.raw = raw
        self.as_of = resolve_as_of(as_of)

    @classmethod
    def at(cls, spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> "Star":
        return cls(RawTables(spark, root), as_of)

    @property
    def spark(self) -> SparkSession:
        return self.raw.spark

    # -- staging -----------------------------------------------------------
    @cached_property
    def stg_account(self) -> DataFrame:
        return staging.stg_account(self.raw.table("crm_account"))

    @cached_property
    def stg_opportunity(self) -> DataFrame:
        return staging.stg_opportunity(self.raw.table("crm_opportunity"), self.raw.table("crm_record_type"))

    @cached_property
    def stg_line_item(self) -> DataFrame:
        return staging.stg_line_item(self.raw.table("crm_opportunity_line_item"))

    @cached_property
    def stg_product(self) -> DataFrame:
        return staging.stg_product(self.raw.table("crm_product"))

    @cached_property
    def stg_crm_user(self) -> DataFrame:
        return staging.stg_crm_user(self.raw.table("crm_user"))

    @cached_property
    def stg_workspace(self) -> DataFrame:
        return staging.stg_workspace(self.raw.table("psa_workspace"))

    @cached_property
    def stg_time_entry(self) -> DataFrame:
        return staging.stg_time_entry(self.raw.table("psa_time_entry"))

    @cached_property
    def time_entry_measures(self) -> DataFrame:
        return staging.time_entry_measures(self.raw.table("psa_time_entry"))

    @cached_property
    def stg_story(self) -> DataFrame:
        return staging.stg_story(self.raw.table("psa_story"))

    @cached_property
    def stg_psa_user(self) -> DataFrame:
        return staging.stg_psa_user(self.raw.table("psa_user"))

    # -- rollups -----------------------------------------------------------
    @cached_property
    def line_rollup(self) -> DataFrame:
        return rollups.deal_line_rollup(self.stg_line_item, self.stg_product)

    @cached_property
    def line_item_totals(self) -> DataFrame:
        return self.line_rollup.select(*rollups.LINE_TOTAL_COLUMNS)

    @cached_property
    def primary_product(self) -> DataFrame:
        return self.line_rollup.select(*rollups.PRIMARY_PRODUCT_COLUMNS)

    @cached_property
    def time_rollup(self) -> DataFrame:
        """Time totals and lead (with name and title) per workspace."""
        return rollups.with_lead_names(rollups.workspace_time_rollup(self.time_entry_measures, distinct_counts=False), self.stg_psa_user)

    @cached_property
    def workspace_time_totals(self) -> DataFrame:
        return rollups.workspace_time_totals(self.time_entry_measures)

    @cached_property
    def workspace_top_contributor(self) -> DataFrame:
        return rollups.workspace_top_contributor(self.time_entry_measures, self.stg_psa_user)

    @cached_property
    def story_summary(self) -> DataFrame:
        return rollups.story_summary(self.stg_story)

    @cached_property
    def account_deal_stats(self) -> DataFrame:
        return rollups.account_deal_stats(self.stg_opportunity)

    @cached_property
    def product_sales_stats(self) -> DataFrame:
        return rollups.product_sales_stats(self.stg_line_item)

    @cached_property
    def user_utilization(self) -> DataFrame:
        return rollups.user_utilization(self.time_entry_measures)

    @cached_property
    def user_identity_match(self) -> DataFrame:
        return identity.user_identity_match(self.stg_crm_user, self.stg_psa_user)

    @cached_property
    def workspace_rollups(self) -> DataFrame:
        return marts.workspace_rollups(self.stg_workspace, self.time_rollup, self.story_summary)

    @cached_property
    def without_measures(self) -> "Star":
        """The same star with the time and task measures of workspaces and people left
        NULL, for jobs that use none of them: Spark drops the joins with the empty
        rollups, so time entries and tasks are not read."""
        out = Star(self.raw, self.as_of)
        for name in ("time_rollup", "story_summary", "user_utilization"):
            out.__dict__[name] = getattr(self, name).where(F.lit(False))
        return out

    # -- marts -------------------------------------------------------------
    @cached_property
    def dim_customer(self) -> DataFrame:
        return marts.dim_customer(self.stg_account, self.account_deal_stats)

    @cached_property
    def dim_product(self) -> DataFrame:
        return marts.dim_product(self.stg_product, self.product_sales_stats)

    @cached_property
    def dim_user(self) -> DataFrame:
        return identity.dim_user(self.user_identity_match, self.user_utilization)

    @cached_property
    def dim_project(self) -> DataFrame:
        return marts.dim_project(self.workspace_rollups, self.as_of)

    @cached_property
    def fact_deal_delivery(self) -> DataFrame:
        return marts.fact_deal_delivery(
            self.stg_opportunity, self.workspace_rollups, self.stg_account,
            self.stg_crm_user, self.line_rollup, self.as_of,
        )

    def mart(self, name: str) -> DataFrame:
        if name not in MART_NAMES:
            raise KeyError(name)
        return getattr(self, name)


MART_NAMES = ("dim_customer", "dim_product", "dim_user", "dim_project", "fact_deal_delivery")
