"""Staging layer: one cleaned view per raw table.

Staging keeps live rows (a soft-delete flag that is true *or NULL* drops the
row), gives columns their model names and converts PSA units (cents to
dollars, minutes to hours). Nothing is trimmed, case-folded or deduplicated
here; later layers decide how to treat dirty values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closeloop.functions import numeric as N
from closeloop.functions import rules as R
from closeloop.sources.raw import live

# The one record type whose deals are bookings; matched exactly (case and
# spaces matter), whatever its object type.
BOOKING_RECORD_TYPE = "Booking"


def stg_account(account: DataFrame) -> DataFrame:
    return live(account, "is_deleted").select(
        F.col("id").alias("account_id"),
        F.col("name").alias("account_name"),
        F.col("parent_id").alias("parent_account_id"),
        "industry", "annual_revenue", "number_of_employees", "billing_city",
        "billing_state", "billing_country", "billing_postal_code", "phone",
        "website", "owner_id", "created_date", "last_activity_date", "is_deleted",
    )


def stg_opportunity(opportunity: DataFrame, record_type: DataFrame,
                    record_type_name: str = BOOKING_RECORD_TYPE) -> DataFrame:
    # Record types are CRM configuration, normally a few rows: Spark
    # broadcasts them when their measured size (file size, then the runtime
    # size under adaptive execution) is below the broadcast threshold, which
    # keeps the large deal scan free of a shuffle; a larger table sort-merges.
    types = record_type.where(F.col("name") == record_type_name).select(
        F.col("id").alias("_rt_id"),
        F.col("name").alias("record_type_name"),
        F.col("sobject_type").alias("record_type_object"),
    )
    deals = live(opportunity, "is_deleted")
    return deals.join(types, deals["record_type_id"] == types["_rt_id"], "inner").select(
        F.col("id").alias("opportunity_id"),
        "account_id", "owner_id",
        F.col("name").alias("opportunity_name"),
        "stage_name", "amount", "probability", "close_date",
        F.col("type").alias("opportunity_type"),
        "lead_source",
        F.col("forecast_category_name").alias("forecast_category"),
        "is_closed", "is_won", "currency_iso_code", "fiscal_quarter",
        "fiscal_year", "push_count", "last_activity_date", "created_date",
        "is_deleted", "record_type_name", "record_type_object",
        F.col("linked_booking_opportunity_c").alias("linked_booking_opportunity_id"),
    )


def stg_line_item(line_item: DataFrame) -> DataFrame:
    return live(line_item, "is_deleted").select(
        F.col("id").alias("line_item_id"),
        "opportunity_id",
        F.col("product_2_id").alias("product_id"),
        F.col("name").alias("line_item_name"),
        "product_code", "quantity", "unit_price", "list_price", "total_price",
        F.col("discount").alias("discount_percent"),
        "service_date", "currency_iso_code", "created_date", "is_deleted",
    )


def stg_product(product: DataFrame) -> DataFrame:
    return live(product, "is_deleted").select(
        F.col("id").alias("product_id"),
        F.col("name").alias("product_name"),
        "product_code",
        F.col("description").alias("product_description"),
        F.col("family").alias("product_family"),
        "is_active", "currency_iso_code", "created_date", "is_deleted",
    )


def stg_crm_user(user: DataFrame) -> DataFrame:
    return user.select(
        F.col("id").alias("sf_user_id"),
        F.col("name").alias("full_name"),
        "first_name", "last_name", "email", "title", "department", "is_active",
        "user_role_id", "manager_id", "created_date",
    )


def stg_workspace(workspace: DataFrame) -> DataFrame:
    return live(workspace, "_fivetran_deleted").select(
        F.col("id").alias("workspace_id"),
        F.col("title").alias("project_name"),
        F.col("description").alias("project_description"),
        F.col("status_key").alias("status_code"),
        "status_message",
        R.project_status(F.col("archived"), F.col("status_key")).alias("project_status"),
        "start_date", "due_date", "effective_due_date", "percentage_complete",
        F.col("budgeted").alias("is_budgeted"),
        N.cents_to_dollars("price_in_cents").alias("budget_dollars"),
        N.cents_to_dollars("budget_used_in_cents").alias("budget_used_dollars"),
        F.col("over_budget").alias("is_over_budget"),
        "currency", "creator_id",
        F.col("archived").alias("is_archived"),
        F.col("custom_opportunity_id_from_salesforce_").alias("linked_opportunity_id"),
        F.col("custom_intacct_customer_id").alias("intacct_customer_id"),
        F.col("custom_sales_rep_name").alias("sales_rep_name"),
        N.cents_to_dollars("custom_mrr_amount_in_cents").alias("mrr_amount"),
        N.cents_to_dollars("custom_ps_amount_amount_in_cents").alias("ps_amount"),
        F.col("custom_close_won_date").alias("deal_close_date"),
        F.col("created_at").alias("created_date"),
    )


def stg_time_entry(time_entry: DataFrame) -> DataFrame:
    hours = N.minutes_to_hours("time_in_minutes")
    rate = N.cents_to_dollars("rate_in_cents")
    cost_rate = N.cents_to_dollars("cost_rate_in_cents")
    return live(time_entry, "_fivetran_deleted").select(
        F.col("id").alias("time_entry_id"),
        "workspace_id", "story_id", "user_id", "date_performed", "time_in_minutes",
        hours.alias("time_in_hours"),
        F.col("billable").alias("is_billable"),
        F.col("approved").alias("is_approved"),
        "is_invoiced",
        rate.alias("rate_dollars"),
        cost_rate.alias("cost_rate_dollars"),
        # Revenue prices every entry, billable or not, approved or not.
        N.exact_product(hours, rate, "decimal(22,6)", "decimal(15,2)", "decimal(38,8)").alias("revenue_dollars"),
        N.exact_product(hours, cost_rate, "decimal(22,6)", "decimal(15,2)", "decimal(38,8)").alias("cost_dollars"),
        "currency", "notes",
        F.col("created_at").alias("created_date"),
    )


def time_entry_measures(time_entry: DataFrame) -> DataFrame:
    """Live time entries with integer measures for the time rollups: whole
    minutes with their hour-rounding fix term, and rates in cents. Rollups sum
    these as longs and convert once per group, giving the same exact totals
    as summing the staged decimal hours and dollars at a fraction of the cost."""
    m = F.col("time_in_minutes")
    return live(time_entry, "_fivetran_deleted").select(
        F.col("id").alias("time_entry_id"),
        "workspace_id", "user_id", "date_performed",
        F.col("billable").alias("is_billable"),
        m.alias("minutes"),
        N.hour_rounding_fix(m).alias("hour_fix"),
        F.col("rate_in_cents").alias("rate_cents"),
        F.col("cost_rate_in_cents").alias("cost_rate_cents"),
    )


def stg_story(story: DataFrame) -> DataFrame:
    # Tasks keep their delete flag unapplied: deleted tasks still count.
    return story.select(
        F.col("id").alias("story_id"),
        "workspace_id",
        F.col("title").alias("story_title"),
        "story_type",
        F.col("state").alias("story_state"),
        N.cents_to_dollars("budget_estimate_in_cents").alias("budget_estimate_dollars"),
        N.minutes_to_hours("time_estimate_in_minutes").alias("time_estimate_hours"),
        N.minutes_to_hours("logged_billable_time_in_minutes").alias("logged_billable_hours"),
        N.minutes_to_hours("logged_nonbillable_time_in_minutes").alias("logged_nonbillable_hours"),
        "percentage_complete", "due_date", "start_date",
        F.col("created_at").alias("created_date"),
    )


def stg_psa_user(user: DataFrame) -> DataFrame:
    return live(user, "_fivetran_deleted").select(
        F.col("id").alias("ml_user_id"),
        "full_name",
        F.col("email_address").alias("email"),
        F.col("headline").alias("job_title"),
        "role_id",
    )
