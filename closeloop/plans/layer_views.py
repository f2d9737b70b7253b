"""Lasting views of the staging and rollup layers in the catalog.

A catalog view can only be stored as SQL text, so this module states the two
layers once more in SQL: ``stg.<name>`` over the raw Parquet tables and
``int.<name>`` over the staging views. The views hold the same rows as the
DataFrames of the same names in :class:`closeloop.plans.star.Star`, always as of
the current raw tables, and cost nothing until someone queries them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

from closeloop.functions import rules as R
from closeloop.plans.staging import BOOKING_RECORD_TYPE
from closeloop.sources.raw import RawTables
from closeloop.sources.schemas import RAW_TABLES


def _dollars(cents: str) -> str:
    return f"CAST(CAST({cents} AS DECIMAL(20,0)) / 100BD AS DECIMAL(20,2))"


def _hours(minutes: str) -> str:
    return f"CAST(CAST({minutes} AS DECIMAL(20,0)) / 60BD AS DECIMAL(38,6))"


def _priced(minutes: str, cents: str) -> str:
    return f"CAST(CAST({_hours(minutes)} AS DECIMAL(22,6)) * CAST({_dollars(cents)} AS DECIMAL(15,2)) AS DECIMAL(38,8))"


def _money(value: str) -> str:
    return f"CAST(round({value}, 2) AS DECIMAL(38,2))"


def _ratio(num: str, den: str, factor: int = 1) -> str:
    """``factor * num / den`` rounded half away from zero to 2 places; see
    :func:`closeloop.functions.numeric.ratio`."""
    n, d = (f"CAST({x} AS DECIMAL(28,8))" for x in (num, den))
    whole = f"CAST((abs({n}) * {200 * factor} + abs({d})) div (abs({d}) * 2) AS DECIMAL(38,0))"
    return f"CASE WHEN {d} <> 0 THEN CAST(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -{whole} ELSE {whole} END * 0.01BD AS DECIMAL(38,2)) END"


_STATUS = " ".join(f"WHEN status_key = {code} THEN '{label}'" for code, label in R.PROJECT_STATUS_LABELS.items())

# Raw tables stand in braces.
STAGING = {
    "stg_account": """
        SELECT id AS account_id, name AS account_name, parent_id AS parent_account_id, industry, annual_revenue, number_of_employees,
               billing_city, billing_state, billing_country, billing_postal_code, phone, website, owner_id, created_date, last_activity_date, is_deleted
        FROM {crm_account} WHERE is_deleted = false""",
    "stg_opportunity": f"""
        SELECT d.id AS opportunity_id, account_id, owner_id, d.name AS opportunity_name, stage_name, amount, probability, close_date,
               type AS opportunity_type, lead_source, forecast_category_name AS forecast_category, is_closed, is_won, currency_iso_code,
               fiscal_quarter, fiscal_year, push_count, last_activity_date, created_date, is_deleted, t.name AS record_type_name,
               t.sobject_type AS record_type_object, linked_booking_opportunity_c AS linked_booking_opportunity_id
        FROM {{crm_opportunity}} d JOIN {{crm_record_type}} t ON d.record_type_id = t.id
        WHERE is_deleted = false AND t.name = '{BOOKING_RECORD_TYPE}'""",
    "stg_line_item": """
        SELECT id AS line_item_id, opportunity_id, product_2_id AS product_id, name AS line_item_name, product_code, quantity, unit_price,
               list_price, total_price, discount AS discount_percent, service_date, currency_iso_code, created_date, is_deleted
        FROM {crm_opportunity_line_item} WHERE is_deleted = false""",
    "stg_product": """
        SELECT id AS product_id, name AS product_name, product_code, description AS product_description, family AS product_family,
               is_active, currency_iso_code, created_date, is_deleted
        FROM {crm_product} WHERE is_deleted = false""",
    "stg_crm_user": """
        SELECT id AS sf_user_id, name AS full_name, first_name, last_name, email, title, department, is_active, user_role_id, manager_id, created_date
        FROM {crm_user}""",
    "stg_workspace": f"""
        SELECT id AS workspace_id, title AS project_name, description AS project_description, status_key AS status_code, status_message,
               CASE WHEN archived THEN 'archived' {_STATUS} ELSE 'unknown' END AS project_status,
               start_date, due_date, effective_due_date, percentage_complete, budgeted AS is_budgeted,
               {_dollars('price_in_cents')} AS budget_dollars, {_dollars('budget_used_in_cents')} AS budget_used_dollars,
               over_budget AS is_over_budget, currency, creator_id, archived AS is_archived,
               custom_opportunity_id_from_salesforce_ AS linked_opportunity_id, custom_intacct_customer_id AS intacct_customer_id,
               custom_sales_rep_name AS sales_rep_name, {_dollars('custom_mrr_amount_in_cents')} AS mrr_amount,
               {_dollars('custom_ps_amount_amount_in_cents')} AS ps_amount, custom_close_won_date AS deal_close_date, created_at AS created_date
        FROM {{psa_workspace}} WHERE _fivetran_deleted = false""",
    "stg_time_entry": f"""
        SELECT id AS time_entry_id, workspace_id, story_id, user_id, date_performed, time_in_minutes, {_hours('time_in_minutes')} AS time_in_hours,
               billable AS is_billable, approved AS is_approved, is_invoiced,
               {_dollars('rate_in_cents')} AS rate_dollars, {_dollars('cost_rate_in_cents')} AS cost_rate_dollars,
               {_priced('time_in_minutes', 'rate_in_cents')} AS revenue_dollars, {_priced('time_in_minutes', 'cost_rate_in_cents')} AS cost_dollars,
               currency, notes, created_at AS created_date
        FROM {{psa_time_entry}} WHERE _fivetran_deleted = false""",
    "stg_story": f"""
        SELECT id AS story_id, workspace_id, title AS story_title, story_type, state AS story_state,
               {_dollars('budget_estimate_in_cents')} AS budget_estimate_dollars, {_hours('time_estimate_in_minutes')} AS time_estimate_hours,
               {_hours('logged_billable_time_in_minutes')} AS logged_billable_hours,
               {_hours('logged_nonbillable_time_in_minutes')} AS logged_nonbillable_hours,
               percentage_complete, due_date, start_date, created_at AS created_date
        FROM {{psa_story}}""",
    "stg_psa_user": """
        SELECT id AS ml_user_id, full_name, email_address AS email, headline AS job_title, role_id
        FROM {psa_user} WHERE _fivetran_deleted = false""",
}

# Lines are grouped by product first; a group's size weighs its lines.
_LINES = """
        WITH groups AS (
          SELECT opportunity_id, product_id, count(*) AS n, if(product_id IS NULL, 1, count(*)) AS w,
                 sum(total_price) AS price, sum(quantity) AS quantity, sum(unit_price) AS unit, count(unit_price) AS units,
                 sum(discount_percent) AS discount, count(discount_percent) AS discounts, max(total_price) AS high, min(total_price) AS low,
                 min(struct(total_price IS NOT NULL, coalesce(-total_price, 0), line_item_id)) AS place,
                 min_by(struct(total_price AS value), struct(total_price IS NOT NULL, coalesce(-total_price, 0), line_item_id)) AS first
          FROM stg.stg_line_item GROUP BY opportunity_id, product_id),
        named AS (SELECT g.*, product_name, product_family FROM groups g LEFT JOIN stg.stg_product p ON g.product_id = p.product_id)"""
_BILLABLE = "sum(CASE WHEN is_billable THEN time_in_hours ELSE 0 END)"
_EMAIL = "lower(translate(email, 'Σİ', 'σi'))"

ROLLUPS = {
    "line_item_totals": f"""{_LINES}
        SELECT opportunity_id, sum(n) AS line_item_count, count(product_id) AS unique_products, count(DISTINCT product_family) AS unique_product_families,
               {_money('sum(w * price)')} AS total_line_item_value, {_money('sum(w * quantity)')} AS total_quantity,
               {_ratio('sum(w * unit)', 'sum(w * units)')} AS avg_unit_price, {_ratio('sum(w * discount)', 'sum(w * discounts)')} AS avg_discount_pct,
               {_money('max(high)')} AS largest_line_item_value, {_money('min(low)')} AS smallest_line_item_value,
               array_join(array_sort(collect_set(product_family)), ', ') AS all_product_families
        FROM named GROUP BY opportunity_id""",
    "primary_product": f"""{_LINES},
        firsts AS (
          SELECT opportunity_id, min_by(struct(product_id, product_name, product_family, first.value), place) AS p, sum(w * price) AS total
          FROM named GROUP BY opportunity_id)
        SELECT opportunity_id, p.product_id AS primary_product_id, p.product_name AS primary_product_name, p.product_family AS primary_product_family,
               CASE WHEN p.product_id IS NOT NULL THEN p.value END AS primary_product_value,
               CASE WHEN p.product_id IS NOT NULL THEN {_ratio('p.value', 'total', 100)} END AS primary_product_value_pct
        FROM firsts""",
    "workspace_time_totals": f"""
        SELECT workspace_id, count(DISTINCT time_entry_id) AS total_time_entries, count(DISTINCT user_id) AS unique_contributors,
               count(DISTINCT date_performed) AS days_worked, {_money('sum(time_in_hours)')} AS total_hours, {_money(_BILLABLE)} AS billable_hours,
               {_money('sum(CASE WHEN NOT is_billable THEN time_in_hours ELSE 0 END)')} AS non_billable_hours,
               {_money('sum(revenue_dollars)')} AS total_revenue, {_money('sum(cost_dollars)')} AS total_cost,
               {_money('sum(revenue_dollars) - sum(cost_dollars)')} AS gross_margin,
               {_ratio('sum(CASE WHEN is_billable THEN rate_dollars END)', 'count(CASE WHEN is_billable THEN rate_dollars END)')} AS avg_bill_rate,
               {_ratio('sum(cost_rate_dollars)', 'count(cost_rate_dollars)')} AS avg_cost_rate,
               {_ratio(_BILLABLE, 'sum(time_in_hours)', 100)} AS billability_pct,
               min(date_performed) AS first_time_entry_date, max(date_performed) AS last_time_entry_date,
               datediff(max(date_performed), min(date_performed)) + 1 AS span_days
        FROM stg.stg_time_entry GROUP BY workspace_id""",
    "workspace_top_contributor": """
        WITH people AS (SELECT workspace_id, user_id, sum(time_in_hours) AS hours FROM stg.stg_time_entry GROUP BY workspace_id, user_id),
        leads AS (
          SELECT workspace_id, CASE WHEN NOT bool_or(user_id IS NULL) THEN min_by(struct(user_id, hours), struct(-hours, user_id)) END AS lead
          FROM people GROUP BY workspace_id)
        SELECT workspace_id, full_name AS top_contributor_name, job_title AS top_contributor_title, lead.hours AS top_contributor_hours
        FROM leads LEFT JOIN stg.stg_psa_user ON lead.user_id = ml_user_id""",
    "story_summary": f"""
        SELECT workspace_id, count(*) AS total_stories, count_if(story_state = 'completed') AS completed_stories,
               count_if(story_state = 'in progress') AS in_progress_stories, count_if(story_state = 'not started') AS not_started_stories,
               {_ratio("count_if(story_state = 'completed')", 'count(*)', 100)} AS story_completion_pct,
               {_money('sum(time_estimate_hours)')} AS total_estimated_hours, {_money('sum(logged_billable_hours)')} AS total_logged_billable_hours,
               {_money('sum(logged_nonbillable_hours)')} AS total_logged_nonbillable_hours, {_money('sum(budget_estimate_dollars)')} AS total_budget_estimate,
               count(DISTINCT story_type) AS unique_story_types, min(start_date) AS earliest_story_start, max(due_date) AS latest_story_due
        FROM stg.stg_story GROUP BY workspace_id""",
    "account_deal_stats": f"""
        SELECT account_id, count(*) AS total_opportunities, count_if(is_won) AS won_opportunities, count_if(is_closed AND NOT is_won) AS lost_opportunities,
               count_if(NOT is_closed) AS open_opportunities, CAST(sum(CASE WHEN is_won THEN amount ELSE 0 END) AS DECIMAL(38,2)) AS total_won_revenue,
               CAST(sum(CASE WHEN NOT is_closed THEN amount ELSE 0 END) AS DECIMAL(38,2)) AS open_pipeline_value,
               try_divide(CAST(sum(CASE WHEN is_won THEN amount END) AS DOUBLE), count(CASE WHEN is_won THEN amount END)) AS avg_won_deal_size,
               {_ratio('count_if(is_won)', 'count_if(is_closed)', 100)} AS win_rate_pct
        FROM stg.stg_opportunity GROUP BY account_id""",
    "product_sales_stats": """
        SELECT product_id, count(*) AS times_sold, count(DISTINCT opportunity_id) AS unique_opportunities,
               CAST(sum(total_price) AS DECIMAL(38,2)) AS total_revenue, CAST(sum(quantity) AS DECIMAL(38,2)) AS total_quantity_sold,
               try_divide(CAST(sum(unit_price) AS DOUBLE), count(unit_price)) AS avg_selling_price
        FROM stg.stg_line_item GROUP BY product_id""",
    "user_utilization": f"""
        SELECT user_id, sum(time_in_hours) AS total_hours, {_BILLABLE} AS billable_hours, count(DISTINCT workspace_id) AS active_projects,
               {_ratio(_BILLABLE, 'sum(time_in_hours)', 100)} AS utilization_pct
        FROM stg.stg_time_entry GROUP BY user_id""",
    "user_identity_match": f"""
        WITH logins AS (
          SELECT {_EMAIL} AS address, min_by(struct(*), struct(CASE WHEN is_active THEN 1 WHEN NOT is_active THEN 2 ELSE 0 END, sf_user_id)) AS c
          FROM stg.stg_crm_user WHERE email IS NOT NULL GROUP BY {_EMAIL}
          UNION ALL SELECT NULL, struct(*) FROM stg.stg_crm_user WHERE email IS NULL),
        people AS (
          SELECT {_EMAIL} AS address, min_by(struct(*), ml_user_id) AS p FROM stg.stg_psa_user WHERE email IS NOT NULL GROUP BY {_EMAIL})
        SELECT c.sf_user_id, p.ml_user_id, coalesce(c.full_name, p.full_name) AS full_name, coalesce(c.email, p.email) AS email, c.title AS sf_title,
               p.job_title AS ml_title, c.department, c.is_active AS is_active_salesforce, c.manager_id,
               CASE WHEN p.ml_user_id IS NULL THEN '{R.CRM_ONLY}' WHEN c.sf_user_id IS NULL THEN '{R.PSA_ONLY}' ELSE '{R.MATCHED}' END AS match_status
        FROM logins FULL JOIN people ON logins.address = people.address""",
}


def create_layer_views(spark: SparkSession, root: str, catalog_root: str) -> None:
    """Create or replace the views ``stg.*`` and ``int.*`` over the raw tables under
    ``root``. Schemas that do not exist yet are placed under ``catalog_root``."""
    raw = RawTables(spark, root)
    tables = {name: "parquet.`{}`".format(raw.path(name).replace("`", "``")) for name in RAW_TABLES}
    for schema, views in (("stg", {name: sql.format(**tables) for name, sql in STAGING.items()}), ("int", ROLLUPS)):
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}` LOCATION '{catalog_root}/{schema}'")
        # Most of the time goes into reading the schemas of the files, so the views of a layer are made side by side.
        statements = [f"CREATE OR REPLACE VIEW `{schema}`.{name} AS {sql}" for name, sql in views.items()]
        with ThreadPoolExecutor(len(statements)) as pool:
            list(pool.map(spark.sql, statements))
