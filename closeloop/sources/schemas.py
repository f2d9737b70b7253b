"""Declared schemas of the ten raw landing tables.

The CRM sync delivers money as ``decimal(18,2)``; the PSA sync delivers money
as integer cents and ids as 64-bit integers. Timestamps carry no time zone.
Reading through these schemas (rather than inferring) pins every type, so a
file that drifts fails loudly at the scan instead of deep inside a join.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_B = T.BooleanType()
_I = T.IntegerType()
_L = T.LongType()
_D = T.DateType()
_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(18, 2)
_PCT = T.DecimalType(5, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "crm_record_type": _schema(
        ("id", _S), ("name", _S), ("sobject_type", _S), ("description", _S),
        ("is_active", _B), ("_fivetran_synced", _TS),
    ),
    "crm_account": _schema(
        ("id", _S), ("name", _S), ("parent_id", _S), ("industry", _S),
        ("annual_revenue", _MONEY), ("number_of_employees", _I),
        ("billing_city", _S), ("billing_state", _S), ("billing_country", _S),
        ("billing_postal_code", _S), ("phone", _S), ("website", _S),
        ("owner_id", _S), ("created_date", _TS), ("last_activity_date", _D),
        ("is_deleted", _B), ("_fivetran_synced", _TS),
    ),
    "crm_user": _schema(
        ("id", _S), ("name", _S), ("first_name", _S), ("last_name", _S),
        ("email", _S), ("title", _S), ("department", _S), ("is_active", _B),
        ("user_role_id", _S), ("manager_id", _S), ("created_date", _TS),
        ("_fivetran_synced", _TS),
    ),
    "crm_product": _schema(
        ("id", _S), ("name", _S), ("product_code", _S), ("description", _S),
        ("family", _S), ("is_active", _B), ("list_price", _MONEY),
        ("currency_iso_code", _S), ("created_date", _TS), ("is_deleted", _B),
        ("_fivetran_synced", _TS),
    ),
    "crm_opportunity": _schema(
        ("id", _S), ("account_id", _S), ("owner_id", _S), ("record_type_id", _S),
        ("name", _S), ("stage_name", _S), ("amount", _MONEY),
        ("probability", _PCT), ("close_date", _D), ("type", _S),
        ("lead_source", _S), ("forecast_category_name", _S), ("is_closed", _B),
        ("is_won", _B), ("currency_iso_code", _S), ("fiscal_quarter", _I),
        ("fiscal_year", _I), ("push_count", _I), ("last_activity_date", _D),
        ("created_date", _TS), ("linked_booking_opportunity_c", _S),
        ("is_deleted", _B), ("_fivetran_synced", _TS),
    ),
    "crm_opportunity_line_item": _schema(
        ("id", _S), ("opportunity_id", _S), ("product_2_id", _S), ("name", _S),
        ("product_code", _S), ("quantity", _MONEY), ("unit_price", _MONEY),
        ("list_price", _MONEY), ("total_price", _MONEY), ("discount", _PCT),
        ("service_date", _D), ("currency_iso_code", _S), ("created_date", _TS),
        ("is_deleted", _B), ("_fivetran_synced", _TS),
    ),
    "psa_user": _schema(
        ("id", _L), ("full_name", _S), ("email_address", _S), ("headline", _S),
        ("role_id", _L), ("_fivetran_deleted", _B), ("_fivetran_synced", _TS),
    ),
    "psa_workspace": _schema(
        ("id", _L), ("title", _S), ("description", _S), ("status_key", _I),
        ("status_message", _S), ("archived", _B), ("start_date", _D),
        ("due_date", _D), ("effective_due_date", _D), ("percentage_complete", _I),
        ("budgeted", _B), ("price_in_cents", _L), ("budget_used_in_cents", _L),
        ("over_budget", _B), ("currency", _S), ("creator_id", _L),
        ("custom_opportunity_id_from_salesforce_", _S),
        ("custom_intacct_customer_id", _S), ("custom_sales_rep_name", _S),
        ("custom_mrr_amount_in_cents", _L), ("custom_ps_amount_amount_in_cents", _L),
        ("custom_close_won_date", _D), ("created_at", _TS),
        ("_fivetran_deleted", _B), ("_fivetran_synced", _TS),
    ),
    "psa_time_entry": _schema(
        ("id", _L), ("workspace_id", _L), ("story_id", _L), ("user_id", _L),
        ("date_performed", _D), ("time_in_minutes", _L), ("billable", _B),
        ("approved", _B), ("is_invoiced", _B), ("rate_in_cents", _L),
        ("cost_rate_in_cents", _L), ("currency", _S), ("notes", _S),
        ("created_at", _TS), ("_fivetran_deleted", _B), ("_fivetran_synced", _TS),
    ),
    "psa_story": _schema(
        ("id", _L), ("workspace_id", _L), ("title", _S), ("story_type", _S),
        ("state", _S), ("budget_estimate_in_cents", _L),
        ("time_estimate_in_minutes", _L), ("logged_billable_time_in_minutes", _L),
        ("logged_nonbillable_time_in_minutes", _L), ("percentage_complete", _I),
        ("start_date", _D), ("due_date", _D), ("created_at", _TS),
        ("_fivetran_deleted", _B), ("_fivetran_synced", _TS),
    ),
    "sales_quota": _schema(
        ("id", _L), ("owner_id", _S), ("fiscal_year", _I), ("fiscal_quarter", _I),
        ("quota_amount", _MONEY), ("currency_iso_code", _S), ("created_date", _TS),
        ("is_deleted", _B), ("_fivetran_synced", _TS),
    ),
}

# Soft-delete flag of each raw table; None where the table has none.
DELETE_FLAGS: dict[str, str | None] = {
    "crm_record_type": None,
    "crm_account": "is_deleted",
    "crm_user": None,
    "crm_product": "is_deleted",
    "crm_opportunity": "is_deleted",
    "crm_opportunity_line_item": "is_deleted",
    "psa_user": "_fivetran_deleted",
    "psa_workspace": "_fivetran_deleted",
    "psa_time_entry": "_fivetran_deleted",
    "psa_story": "_fivetran_deleted",
}

# The landing tables that the star schema is built from.
RAW_TABLES: tuple[str, ...] = tuple(DELETE_FLAGS)
LANDED_AT = "_fivetran_synced"
