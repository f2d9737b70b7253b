"""Reference SQL: each job restated as one DuckDB query over the raw tables.

These queries are an independent statement of what the jobs compute, written
for DuckDB with the raw tables registered as views under their own names
(``crm_opportunity``, ``psa_time_entry``, ...). They are used as test oracles:
DuckDB runs them on one machine, and the tests compare their results with
the Spark jobs' on small data. They favour clarity (windows, self-joins,
recursive CTEs) over scalability; the Spark jobs are the scalable versions.

Rounding follows the jobs: exact values, halves away from zero.
DuckDB turns decimal division into floating point, so every rounded ratio is
computed on 128-bit integers by :func:`_ratio`.
"""

from __future__ import annotations

_SCALE = 100000000  # operands are scaled by 10^8 to integers before dividing


def _ratio(n: str, d: str, places: int, factor: int = 1, out: str = "decimal") -> str:
    """SQL for ``factor * n / d`` rounded half away from zero; NULL when d is
    NULL or zero. ``out`` is 'decimal' (DECIMAL(38, places)) or 'double'."""
    ni = f"CAST(CAST(({n}) AS DECIMAL(38,8)) * {_SCALE} AS HUGEINT)"
    di = f"CAST(CAST(({d}) AS DECIMAL(38,8)) * {_SCALE} AS HUGEINT)"
    q = f"((2 * abs({ni}) * {factor * 10**places} + abs({di})) // (2 * abs({di})))"
    signed = f"(CASE WHEN ({ni} < 0) <> ({di} < 0) THEN -{q} ELSE {q} END)"
    if out == "double":
        val = f"(CAST({signed} AS DOUBLE) / {10**places})"
    elif places == 0:
        val = f"CAST({signed} AS DECIMAL(38,0))"
    else:
        val = f"CAST(CAST({signed} AS DECIMAL(38,0)) * CAST('{10**-places:.{places}f}' AS DECIMAL(18,{places})) AS DECIMAL(38,{places}))"
    return f"(CASE WHEN ({d}) <> 0 THEN {val} END)"


def _mean(x: str, places: int, out: str = "double", where: str | None = None) -> str:
    v = x if where is None else f"CASE WHEN {where} THEN {x} END"
    return _ratio(f"sum({v})", f"count({v})", places, 1, out)


def _r(x: str, places: int, out: str = "double") -> str:
    t = "DOUBLE" if out == "double" else f"DECIMAL(38,{places})"
    return f"CAST(round({x}, {places}) AS {t})"


def _hours(minutes: str) -> str:
    """Minutes to hours rounded half away from zero to 6 places."""
    q = f"((abs({minutes}) * 2000000 + 60) // 120)"
    return (f"CAST(CAST(CASE WHEN {minutes} < 0 THEN -{q} ELSE {q} END AS DECIMAL(38,0)) "
            f"* CAST('0.000001' AS DECIMAL(18,6)) AS DECIMAL(38,6))")


def _dollars(cents: str) -> str:
    return f"CAST(CAST({cents} AS DECIMAL(20,0)) * CAST('0.01' AS DECIMAL(3,2)) AS DECIMAL(20,2))"


# ---------------------------------------------------------------------------
# Staging
# ---------------------------------------------------------------------------

STAGING_CTES = f"""
stg_account AS (
  SELECT id AS account_id, name AS account_name, parent_id AS parent_account_id, industry,
         annual_revenue, number_of_employees, billing_city, billing_state, billing_country,
         billing_postal_code, phone, website, owner_id, created_date, last_activity_date, is_deleted
  FROM crm_account WHERE is_deleted = false
),
stg_opportunity AS (
  SELECT o.id AS opportunity_id, o.account_id, o.owner_id, o.name AS opportunity_name, o.stage_name,
         o.amount, o.probability, o.close_date, o.type AS opportunity_type, o.lead_source,
         o.forecast_category_name AS forecast_category, o.is_closed, o.is_won, o.currency_iso_code,
         o.fiscal_quarter, o.fiscal_year, o.push_count, o.last_activity_date, o.created_date,
         o.is_deleted, rt.name AS record_type_name, rt.sobject_type AS record_type_object,
         o.linked_booking_opportunity_c AS linked_booking_opportunity_id
  FROM crm_opportunity o JOIN crm_record_type rt ON o.record_type_id = rt.id AND rt.name = 'Booking'
  WHERE o.is_deleted = false
),
stg_line_item AS (
  SELECT id AS line_item_id, opportunity_id, product_2_id AS product_id, name AS line_item_name,
         product_code, quantity, unit_price, list_price, total_price, discount AS discount_percent,
         service_date, currency_iso_code, created_date, is_deleted
  FROM crm_opportunity_line_item WHERE is_deleted = false
),
stg_product AS (
  SELECT id AS product_id, name AS product_name, product_code, description AS product_description,
         family AS product_family, is_active, currency_iso_code, created_date, is_deleted
  FROM crm_product WHERE is_deleted = false
),
stg_crm_user AS (
  SELECT id AS sf_user_id, name AS full_name, first_name, last_name, email, title, department,
         is_active, user_role_id, manager_id, created_date
  FROM crm_user
),
stg_workspace AS (
  SELECT id AS workspace_id, title AS project_name, description AS project_description,
         status_key AS status_code, status_message,
         CASE WHEN archived THEN 'archived' WHEN status_key = 0 THEN 'not started'
              WHEN status_key = 1 THEN 'active' WHEN status_key = 2 THEN 'on hold'
              WHEN status_key = 3 THEN 'completed' WHEN status_key = 4 THEN 'cancelled'
              ELSE 'unknown' END AS project_status,
         start_date, due_date, effective_due_date, percentage_complete, budgeted AS is_budgeted,
         {_dollars('price_in_cents')} AS budget_dollars,
         {_dollars('budget_used_in_cents')} AS budget_used_dollars,
         over_budget AS is_over_budget, currency, creator_id, archived AS is_archived,
         custom_opportunity_id_from_salesforce_ AS linked_opportunity_id,
         custom_intacct_customer_id AS intacct_customer_id, custom_sales_rep_name AS sales_rep_name,
         {_dollars('custom_mrr_amount_in_cents')} AS mrr_amount,
         {_dollars('custom_ps_amount_amount_in_cents')} AS ps_amount,
         custom_close_won_date AS deal_close_date, created_at AS created_date
  FROM psa_workspace WHERE _fivetran_deleted = false
),
stg_time_entry AS (
  SELECT time_entry_id, workspace_id, story_id, user_id, date_performed, time_in_minutes, time_in_hours,
         is_billable, is_approved, is_invoiced, rate_dollars, cost_rate_dollars,
         CAST(CAST(time_in_hours AS DECIMAL(18,6)) * CAST(rate_dollars AS DECIMAL(18,2)) AS DECIMAL(38,8)) AS revenue_dollars,
         CAST(CAST(time_in_hours AS DECIMAL(18,6)) * CAST(cost_rate_dollars AS DECIMAL(18,2)) AS DECIMAL(38,8)) AS cost_dollars,
         currency, notes, created_date
  FROM (
    SELECT id AS time_entry_id, workspace_id, story_id, user_id, date_performed, time_in_minutes,
           {_hours('time_in_minutes')} AS time_in_hours, billable AS is_billable,
           approved AS is_approved, is_invoiced, {_dollars('rate_in_cents')} AS rate_dollars,
           {_dollars('cost_rate_in_cents')} AS cost_rate_dollars, currency, notes,
           created_at AS created_date
    FROM psa_time_entry WHERE _fivetran_deleted = false
  )
),
stg_story AS (
  SELECT id AS story_id, workspace_id, title AS story_title, story_type, state AS story_state,
         {_dollars('budget_estimate_in_cents')} AS budget_estimate_dollars,
         {_hours('time_estimate_in_minutes')} AS time_estimate_hours,
         {_hours('logged_billable_time_in_minutes')} AS logged_billable_hours,
         {_hours('logged_nonbillable_time_in_minutes')} AS logged_nonbillable_hours,
         percentage_complete, due_date, start_date, created_at AS created_date
  FROM psa_story
),
stg_psa_user AS (
  SELECT id AS ml_user_id, full_name, email_address AS email, headline AS job_title, role_id
  FROM psa_user WHERE _fivetran_deleted = false
)"""

# ---------------------------------------------------------------------------
# Rollups (line weights by window count, leads by ranking)
# ---------------------------------------------------------------------------

ROLLUP_CTES = f"""
weighted_lines AS (
  SELECT l.*, p.product_name, p.product_family,
         CASE WHEN l.product_id IS NULL THEN 1
              ELSE count(*) OVER (PARTITION BY l.opportunity_id, l.product_id) END AS k,
         row_number() OVER (PARTITION BY l.opportunity_id
                            ORDER BY l.total_price DESC NULLS FIRST, l.line_item_id) AS price_rank
  FROM stg_line_item l LEFT JOIN stg_product p ON l.product_id = p.product_id
),
line_rollup AS (
  SELECT opportunity_id,
         count(DISTINCT line_item_id) AS line_item_count,
         count(DISTINCT product_id) AS unique_products,
         count(DISTINCT product_family) AS unique_product_families,
         CAST(round(sum(k * total_price), 2) AS DECIMAL(38,2)) AS total_line_item_value,
         CAST(round(sum(k * quantity), 2) AS DECIMAL(38,2)) AS total_quantity,
         {_ratio('sum(k * unit_price)', 'sum(CASE WHEN unit_price IS NOT NULL THEN k END)', 2)} AS avg_unit_price,
         {_ratio('sum(k * discount_percent)', 'sum(CASE WHEN discount_percent IS NOT NULL THEN k END)', 2)} AS avg_discount_pct,
         CAST(max(total_price) AS DECIMAL(38,2)) AS largest_line_item_value,
         CAST(min(total_price) AS DECIMAL(38,2)) AS smallest_line_item_value,
         coalesce(string_agg(DISTINCT product_family, ', ' ORDER BY product_family), '') AS all_product_families,
         max(CASE WHEN price_rank = 1 THEN product_id END) AS primary_product_id,
         max(CASE WHEN price_rank = 1 AND product_id IS NOT NULL THEN product_name END) AS primary_product_name,
         max(CASE WHEN price_rank = 1 AND product_id IS NOT NULL THEN product_family END) AS primary_product_family,
         max(CASE WHEN price_rank = 1 AND product_id IS NOT NULL THEN total_price END) AS primary_product_value,
         sum(k * total_price) AS weighted_value
  FROM weighted_lines GROUP BY opportunity_id
),
line_summary AS (
  SELECT *, {_ratio('primary_product_value', 'weighted_value', 2, 100)} AS primary_product_value_pct
  FROM line_rollup
),
time_totals AS (
  SELECT workspace_id,
         count(DISTINCT time_entry_id) AS total_time_entries,
         count(DISTINCT user_id) AS unique_contributors,
         count(DISTINCT date_performed) AS days_worked,
         CAST(round(sum(time_in_hours), 2) AS DECIMAL(38,2)) AS total_hours,
         CAST(round(sum(CASE WHEN is_billable THEN time_in_hours ELSE 0 END), 2) AS DECIMAL(38,2)) AS billable_hours,
         CAST(round(sum(CASE WHEN NOT is_billable THEN time_in_hours ELSE 0 END), 2) AS DECIMAL(38,2)) AS non_billable_hours,
         CAST(round(sum(revenue_dollars), 2) AS DECIMAL(38,2)) AS total_revenue,
         CAST(round(sum(cost_dollars), 2) AS DECIMAL(38,2)) AS total_cost,
         CAST(round(sum(revenue_dollars) - sum(cost_dollars), 2) AS DECIMAL(38,2)) AS gross_margin,
         {_mean('rate_dollars', 2, 'decimal', 'is_billable')} AS avg_bill_rate,
         {_mean('cost_rate_dollars', 2, 'decimal')} AS avg_cost_rate,
         {_ratio('sum(CASE WHEN is_billable THEN time_in_hours ELSE 0 END)', 'sum(time_in_hours)', 2, 100)} AS billability_pct,
         min(date_performed) AS first_time_entry_date,
         max(date_performed) AS last_time_entry_date,
         CAST(max(date_performed) - min(date_performed) + 1 AS INTEGER) AS span_days
  FROM stg_time_entry GROUP BY workspace_id
),
user_hours AS (
  SELECT workspace_id, user_id, sum(time_in_hours) AS hours,
         bool_or(user_id IS NULL) OVER (PARTITION BY workspace_id) AS has_unknown,
         row_number() OVER (PARTITION BY workspace_id ORDER BY sum(time_in_hours) DESC, user_id) AS rn
  FROM stg_time_entry GROUP BY workspace_id, user_id
),
top_contributor AS (
  SELECT h.workspace_id,
         CASE WHEN NOT h.has_unknown THEN u.full_name END AS top_contributor_name,
         CASE WHEN NOT h.has_unknown THEN u.job_title END AS top_contributor_title,
         CAST(CASE WHEN NOT h.has_unknown THEN h.hours END AS DECIMAL(38,6)) AS top_contributor_hours
  FROM user_hours h LEFT JOIN stg_psa_user u ON h.user_id = u.ml_user_id AND NOT h.has_unknown
  WHERE h.rn = 1
),
story_totals AS (
  SELECT workspace_id, count(*) AS total_stories,
         count_if(story_state = 'completed') AS completed_stories,
         count_if(story_state = 'in progress') AS in_progress_stories,
         count_if(story_state = 'not started') AS not_started_stories,
         {_ratio("count_if(story_state = 'completed')", 'count(*)', 2, 100)} AS story_completion_pct,
         CAST(round(sum(time_estimate_hours), 2) AS DECIMAL(38,2)) AS total_estimated_hours,
         CAST(round(sum(logged_billable_hours), 2) AS DECIMAL(38,2)) AS total_logged_billable_hours,
         CAST(round(sum(logged_nonbillable_hours), 2) AS DECIMAL(38,2)) AS total_logged_nonbillable_hours,
         CAST(round(sum(budget_estimate_dollars), 2) AS DECIMAL(38,2)) AS total_budget_estimate,
         count(DISTINCT story_type) AS unique_story_types,
         min(start_date) AS earliest_story_start, max(due_date) AS latest_story_due
  FROM stg_story GROUP BY workspace_id
),
account_stats AS (
  SELECT account_id, count(*) AS total_opportunities,
         count_if(is_won) AS won_opportunities,
         count_if(is_closed AND NOT is_won) AS lost_opportunities,
         count_if(NOT is_closed) AS open_opportunities,
         CAST(sum(CASE WHEN is_won THEN amount ELSE 0 END) AS DECIMAL(38,2)) AS total_won_revenue,
         CAST(sum(CASE WHEN NOT is_closed THEN amount ELSE 0 END) AS DECIMAL(38,2)) AS open_pipeline_value,
         {_mean('amount', 10, 'double', 'is_won')} AS avg_won_deal_size,
         {_ratio('count_if(is_won)', 'count_if(is_closed)', 2, 100)} AS win_rate_pct
  FROM stg_opportunity GROUP BY account_id
),
product_stats AS (
  SELECT product_id, count(*) AS times_sold, count(DISTINCT opportunity_id) AS unique_opportunities,
         CAST(sum(total_price) AS DECIMAL(38,2)) AS total_revenue,
         CAST(sum(quantity) AS DECIMAL(38,2)) AS total_quantity_sold,
         {_mean('unit_price', 10, 'double')} AS avg_selling_price
  FROM stg_line_item GROUP BY product_id
),
utilization AS (
  SELECT user_id, CAST(sum(time_in_hours) AS DECIMAL(38,6)) AS total_hours,
         CAST(sum(CASE WHEN is_billable THEN time_in_hours ELSE 0 END) AS DECIMAL(38,6)) AS billable_hours,
         count(DISTINCT workspace_id) AS active_projects,
         {_ratio('sum(CASE WHEN is_billable THEN time_in_hours ELSE 0 END)', 'sum(time_in_hours)', 2, 100)} AS utilization_pct
  FROM stg_time_entry GROUP BY user_id
),
crm_people AS (
  SELECT * FROM (
    SELECT *, lower(email) AS k, row_number() OVER (
      PARTITION BY lower(email)
      ORDER BY CASE WHEN is_active IS NULL THEN 0 WHEN is_active THEN 1 ELSE 2 END, sf_user_id) AS rn
    FROM stg_crm_user WHERE email IS NOT NULL) WHERE rn = 1
),
psa_people AS (
  SELECT * FROM (
    SELECT *, lower(email) AS k, row_number() OVER (PARTITION BY lower(email) ORDER BY ml_user_id) AS rn
    FROM stg_psa_user WHERE email IS NOT NULL) WHERE rn = 1
),
identities AS (
  SELECT c.sf_user_id, p.ml_user_id, coalesce(c.full_name, p.full_name) AS full_name,
         coalesce(c.email, p.email) AS email, c.title AS sf_title, p.job_title AS ml_title,
         c.department, c.is_active AS is_active_salesforce, c.manager_id,
         CASE WHEN c.sf_user_id IS NOT NULL AND p.ml_user_id IS NOT NULL THEN 'Matched'
              WHEN c.sf_user_id IS NOT NULL THEN 'Salesforce Only' ELSE 'Mavenlink Only' END AS match_status
  FROM crm_people c FULL OUTER JOIN psa_people p ON c.k = p.k
  UNION ALL
  SELECT sf_user_id, CAST(NULL AS BIGINT), full_name, email, title, CAST(NULL AS VARCHAR), department,
         is_active, manager_id, 'Salesforce Only'
  FROM stg_crm_user WHERE email IS NULL
)"""

# ---------------------------------------------------------------------------
# Marts
# ---------------------------------------------------------------------------

def _project_health(as_of: str) -> str:
    return f"""CASE WHEN w.project_status IN ('completed', 'cancelled', 'archived') THEN w.project_status
              WHEN w.budget_used_dollars > w.budget_dollars THEN 'At Risk - Over Budget'
              WHEN w.due_date < {as_of} THEN 'At Risk - Overdue'
              WHEN coalesce(t.billability_pct, 0) < 50 AND t.total_hours > 10 THEN 'At Risk - Low Billability'
              WHEN w.percentage_complete > 0 THEN 'In Progress' ELSE 'Not Started' END"""


AS_OF = "current_date"

MART_CTES = f"""
dim_customer AS (
  SELECT a.account_id, a.account_name, a.industry, a.annual_revenue, a.number_of_employees,
         a.billing_city, a.billing_state, a.billing_country, a.billing_postal_code, a.phone, a.website,
         a.owner_id, a.last_activity_date, a.created_date,
         coalesce(s.total_opportunities, 0) AS total_opportunities,
         coalesce(s.won_opportunities, 0) AS won_opportunities,
         coalesce(s.lost_opportunities, 0) AS lost_opportunities,
         coalesce(s.open_opportunities, 0) AS open_opportunities,
         coalesce(s.total_won_revenue, 0) AS total_won_revenue,
         coalesce(s.open_pipeline_value, 0) AS open_pipeline_value,
         s.avg_won_deal_size, s.win_rate_pct
  FROM stg_account a LEFT JOIN account_stats s ON a.account_id = s.account_id
),
dim_product AS (
  SELECT p.product_id, p.product_name, p.product_code, p.product_description, p.product_family,
         p.is_active, p.currency_iso_code, p.created_date,
         coalesce(s.times_sold, 0) AS times_sold, coalesce(s.unique_opportunities, 0) AS unique_opportunities,
         coalesce(s.total_revenue, 0) AS total_revenue, coalesce(s.total_quantity_sold, 0) AS total_quantity_sold,
         s.avg_selling_price
  FROM stg_product p LEFT JOIN product_stats s ON p.product_id = s.product_id
),
dim_user AS (
  SELECT i.*, coalesce(u.active_projects, 0) AS ml_active_projects,
         coalesce(u.total_hours, 0) AS ml_total_hours, coalesce(u.billable_hours, 0) AS ml_billable_hours,
         u.utilization_pct AS ml_utilization_pct
  FROM identities i LEFT JOIN utilization u ON i.ml_user_id = u.user_id
),
project_health AS (
  SELECT w.workspace_id, w.project_status,
         coalesce(w.due_date < {AS_OF} AND w.project_status = 'active', false) AS is_overdue,
         {_project_health(AS_OF)} AS health_status
  FROM stg_workspace w LEFT JOIN time_totals t ON w.workspace_id = t.workspace_id
),
dim_project AS (
  SELECT w.workspace_id, w.project_name, w.project_description, w.project_status, w.status_message,
         w.start_date, w.due_date, w.effective_due_date, w.percentage_complete, w.is_budgeted,
         w.budget_dollars, w.budget_used_dollars,
         CAST(w.budget_dollars - coalesce(w.budget_used_dollars, 0) AS DECIMAL(21,2)) AS budget_remaining_dollars,
         w.is_over_budget, w.is_archived, w.currency, w.linked_opportunity_id, w.intacct_customer_id,
         w.sales_rep_name, w.mrr_amount, w.ps_amount, w.deal_close_date, w.created_date,
         h.is_overdue, h.health_status,
         coalesce(t.total_hours, 0) AS total_hours, coalesce(t.billable_hours, 0) AS billable_hours,
         coalesce(t.non_billable_hours, 0) AS non_billable_hours,
         coalesce(t.total_revenue, 0) AS total_billable_revenue, coalesce(t.total_cost, 0) AS total_cost,
         coalesce(t.gross_margin, 0) AS gross_margin, t.avg_bill_rate, t.avg_cost_rate, t.billability_pct,
         coalesce(t.unique_contributors, 0) AS unique_contributors,
         t.first_time_entry_date, t.last_time_entry_date,
         c.top_contributor_name, c.top_contributor_title, c.top_contributor_hours,
         coalesce(s.total_stories, 0) AS total_stories, coalesce(s.completed_stories, 0) AS completed_stories,
         coalesce(s.in_progress_stories, 0) AS in_progress_stories,
         s.story_completion_pct, s.total_estimated_hours
  FROM stg_workspace w
  LEFT JOIN project_health h ON w.workspace_id = h.workspace_id
  LEFT JOIN time_totals t ON w.workspace_id = t.workspace_id
  LEFT JOIN top_contributor c ON w.workspace_id = c.workspace_id
  LEFT JOIN story_totals s ON w.workspace_id = s.workspace_id
),
fact_base AS (
  SELECT o.*, w.workspace_id, w.project_name, w.project_status, w.start_date AS project_start_date,
         w.due_date AS project_due_date, w.percentage_complete AS project_pct_complete,
         w.budget_dollars AS project_budget, w.budget_used_dollars AS project_spend,
         w.is_over_budget AS project_is_over_budget,
         a.account_name, a.industry, u.full_name AS sales_rep_name,
         t.total_hours AS t_hours, t.billable_hours AS t_bhours, t.non_billable_hours AS t_nbhours,
         t.total_revenue AS t_rev, t.total_cost AS t_cost, t.gross_margin AS t_margin,
         t.billability_pct AS t_billability, t.avg_bill_rate AS t_bill_rate, t.avg_cost_rate AS t_cost_rate,
         t.unique_contributors AS t_team, t.first_time_entry_date, t.last_time_entry_date, t.span_days,
         c.top_contributor_name, c.top_contributor_title, c.top_contributor_hours,
         s.total_stories, s.completed_stories, s.in_progress_stories, s.story_completion_pct,
         s.total_estimated_hours, l.primary_product_id, l.line_item_count, l.unique_products,
         l.unique_product_families, l.total_line_item_value, l.avg_unit_price, l.avg_discount_pct,
         l.primary_product_name, l.primary_product_family, l.primary_product_value, l.all_product_families,
         {_ratio('coalesce(t.gross_margin, 0)', 't.total_revenue', 2, 100)} AS m_pct
  FROM stg_opportunity o
  LEFT JOIN stg_workspace w ON o.opportunity_id = w.linked_opportunity_id
  LEFT JOIN stg_account a ON o.account_id = a.account_id
  LEFT JOIN stg_crm_user u ON o.owner_id = u.sf_user_id
  LEFT JOIN line_summary l ON o.opportunity_id = l.opportunity_id
  LEFT JOIN time_totals t ON w.workspace_id = t.workspace_id
  LEFT JOIN top_contributor c ON w.workspace_id = c.workspace_id
  LEFT JOIN story_totals s ON w.workspace_id = s.workspace_id
),
fact_deal_delivery AS (
  SELECT opportunity_id, workspace_id, account_id, owner_id AS sales_rep_id, primary_product_id,
         opportunity_name, stage_name, opportunity_type, lead_source, forecast_category, is_closed, is_won,
         currency_iso_code, fiscal_quarter, fiscal_year, record_type_name, record_type_object,
         linked_booking_opportunity_id, account_name, industry, sales_rep_name,
         amount AS deal_amount, probability, push_count, close_date AS deal_close_date,
         created_date AS deal_created_date, last_activity_date AS deal_last_activity_date,
         coalesce(line_item_count, 0) AS line_item_count, coalesce(unique_products, 0) AS unique_products,
         coalesce(unique_product_families, 0) AS unique_product_families,
         coalesce(total_line_item_value, 0) AS total_line_item_value, avg_unit_price, avg_discount_pct,
         primary_product_name, primary_product_family, primary_product_value, all_product_families,
         project_name, project_status, project_start_date, project_due_date, project_pct_complete,
         project_budget, project_spend, project_is_over_budget,
         workspace_id IS NOT NULL AS has_linked_project,
         coalesce(t_hours, 0) AS project_total_hours, coalesce(t_bhours, 0) AS project_billable_hours,
         coalesce(t_nbhours, 0) AS project_non_billable_hours, coalesce(t_rev, 0) AS project_revenue,
         coalesce(t_cost, 0) AS project_cost, coalesce(t_margin, 0) AS project_gross_margin,
         t_billability AS project_billability_pct, t_bill_rate AS project_avg_bill_rate,
         t_cost_rate AS project_avg_cost_rate, coalesce(t_team, 0) AS project_team_size,
         first_time_entry_date AS project_first_time_entry, last_time_entry_date AS project_last_time_entry,
         span_days AS project_active_span_days, top_contributor_name AS project_lead_name,
         top_contributor_title AS project_lead_title, top_contributor_hours AS project_lead_hours,
         coalesce(total_stories, 0) AS project_total_tasks,
         coalesce(completed_stories, 0) AS project_completed_tasks,
         coalesce(in_progress_stories, 0) AS project_in_progress_tasks,
         story_completion_pct AS project_task_completion_pct, total_estimated_hours AS project_estimated_hours,
         {_ratio('coalesce(t_rev, 0)', 'amount', 2, 100)} AS revenue_realization_pct,
         m_pct AS margin_pct,
         CAST(project_start_date - close_date AS INTEGER) AS days_close_to_kickoff,
         CAST(project_due_date - project_start_date AS INTEGER) AS planned_project_duration_days,
         CASE WHEN NOT is_closed THEN 'Open'
              WHEN is_won AND project_status = 'completed' THEN 'Delivered'
              WHEN is_won AND project_status = 'active' THEN 'In Delivery'
              WHEN is_won AND project_status IS NULL THEN 'Won - No Project'
              WHEN is_won THEN 'Won - ' || project_status
              ELSE 'Lost' END AS deal_delivery_status,
         CASE WHEN project_status IN ('completed', 'cancelled', 'archived') THEN project_status
              WHEN project_spend > project_budget THEN 'At Risk - Over Budget'
              WHEN project_due_date < {AS_OF} AND project_status = 'active' THEN 'At Risk - Overdue'
              WHEN t_billability < 50 AND t_hours > 10 THEN 'At Risk - Low Billability'
              WHEN m_pct < 20 AND t_rev > 0 THEN 'At Risk - Low Margin'
              WHEN project_pct_complete > 0 THEN 'On Track'
              WHEN workspace_id IS NULL THEN 'No Project'
              ELSE 'Not Started' END AS project_health_status
  FROM fact_base
)"""

_STAR = f"WITH {STAGING_CTES},{ROLLUP_CTES},{MART_CTES}"


def _on_star(select: str) -> str:
    return f"{_STAR}\n{select}"


def _handoff(days: str) -> str:
    return f"""CASE WHEN {days} <= 7 THEN '1. Within 1 week' WHEN {days} <= 14 THEN '2. 1-2 weeks'
         WHEN {days} <= 30 THEN '3. 2-4 weeks' WHEN {days} <= 60 THEN '4. 1-2 months'
         ELSE '5. Over 2 months' END"""


def _sum0(x: str) -> str:
    return _r(f"sum({x})", 0)


def _pct1(num: str, den: str) -> str:
    return _ratio(num, den, 1, 100, "double")


# ---------------------------------------------------------------------------
# Analyses
# ---------------------------------------------------------------------------

REP_SALES_PERFORMANCE_SQL = _on_star(f"""
SELECT sales_rep_name AS sales_rep, count(*) AS total_opportunities, count_if(is_won) AS won_deals,
       count_if(is_closed AND NOT is_won) AS lost_deals, count_if(NOT is_closed) AS open_deals,
       {_pct1('count_if(is_won)', 'count_if(is_closed)')} AS win_rate_pct,
       {_sum0('CASE WHEN is_won THEN deal_amount ELSE 0 END')} AS closed_won_revenue,
       {_sum0('CASE WHEN NOT is_closed THEN deal_amount ELSE 0 END')} AS open_pipeline_value,
       {_mean('deal_amount', 0, 'double', 'is_won')} AS avg_won_deal_size,
       {_mean('push_count', 1)} AS avg_push_count
FROM fact_deal_delivery WHERE sales_rep_name IS NOT NULL
GROUP BY sales_rep_name HAVING count(*) >= 5
ORDER BY closed_won_revenue DESC NULLS FIRST, sales_rep NULLS LAST LIMIT 15""")

PRODUCT_SALES_PERFORMANCE_SQL = _on_star(f"""
SELECT p.product_family, p.product_name, count(DISTINCT f.opportunity_id) AS opportunities,
       count_if(f.is_won) AS won_deals, {_pct1('count_if(f.is_won)', 'count_if(f.is_closed)')} AS win_rate_pct,
       {_sum0('CASE WHEN f.is_won THEN f.deal_amount ELSE 0 END')} AS total_won_revenue,
       {_mean('f.deal_amount', 0)} AS avg_deal_size, {_mean('f.avg_discount_pct', 1)} AS avg_discount_pct,
       {_mean('f.line_item_count', 1)} AS avg_line_items, {_mean('f.unique_products', 1)} AS avg_products_per_deal
FROM fact_deal_delivery f JOIN dim_product p ON f.primary_product_id = p.product_id
WHERE f.is_closed = true
GROUP BY p.product_family, p.product_name HAVING count(*) >= 10
ORDER BY total_won_revenue DESC NULLS FIRST, p.product_family NULLS LAST, p.product_name NULLS LAST
LIMIT 15""")

DELIVERY_BY_STATUS_SQL = _on_star(f"""
SELECT project_status AS status, count(*) AS project_count,
       {_mean('percentage_complete', 1)} AS avg_completion_pct,
       {_sum0('total_hours')} AS total_hours_logged, {_sum0('billable_hours')} AS billable_hours,
       {_pct1('sum(billable_hours)', 'sum(total_hours)')} AS billability_pct,
       {_sum0('total_billable_revenue')} AS total_revenue, {_sum0('total_cost')} AS total_cost,
       {_sum0('gross_margin')} AS total_margin, {_mean('unique_contributors', 1)} AS avg_team_size,
       {_mean('total_stories', 1)} AS avg_tasks_per_project,
       {_pct1('sum(completed_stories)', 'sum(total_stories)')} AS task_completion_pct
FROM dim_project WHERE project_status IS NOT NULL
GROUP BY project_status ORDER BY project_count DESC, status""")

LEAD_PRODUCTIVITY_SQL = _on_star(f"""
SELECT top_contributor_name AS project_lead, count(*) AS projects_led,
       count_if(project_status = 'completed') AS completed_projects,
       {_mean('percentage_complete', 1)} AS avg_completion_pct,
       {_sum0('total_hours')} AS total_hours_managed, {_sum0('billable_hours')} AS billable_hours_managed,
       {_sum0('total_billable_revenue')} AS total_revenue_generated,
       {_sum0('gross_margin')} AS total_margin_generated, {_mean('unique_contributors', 1)} AS avg_team_size,
       count_if(is_over_budget) AS over_budget_projects,
       {_pct1('count_if(is_over_budget)', 'count(*)')} AS over_budget_pct
FROM dim_project WHERE top_contributor_name IS NOT NULL
GROUP BY top_contributor_name HAVING count(*) >= 10
ORDER BY total_revenue_generated DESC NULLS FIRST, project_lead LIMIT 15""")

REVENUE_LEAKAGE_SQL = _on_star(f"""
SELECT account_name AS customer, opportunity_name AS deal, sales_rep_name AS sales_rep,
       project_lead_name AS project_lead, {_r('deal_amount', 0)} AS deal_amount,
       {_r('project_revenue', 0)} AS project_revenue, {_r('project_revenue - deal_amount', 0)} AS revenue_variance,
       {_r('revenue_realization_pct', 1)} AS realization_pct, project_status, project_health_status
FROM fact_deal_delivery
WHERE is_won = true AND has_linked_project = true AND project_revenue > 0
  AND abs(project_revenue - deal_amount) > 10000
ORDER BY abs(project_revenue - deal_amount) DESC, opportunity_id, workspace_id LIMIT 15""")

HANDOFF_EFFICIENCY_SQL = _on_star(f"""
SELECT {_handoff('days_close_to_kickoff')} AS handoff_speed, count(*) AS deal_count,
       {_mean('deal_amount', 0)} AS avg_deal_size, {_mean('margin_pct', 1)} AS avg_margin_pct,
       {_pct1('count_if(project_is_over_budget)', 'count(*)')} AS over_budget_pct,
       {_mean('project_pct_complete', 1)} AS avg_completion_pct,
       count_if(project_health_status LIKE 'At Risk%') AS at_risk_count,
       {_sum0('project_revenue')} AS total_project_revenue, {_sum0('project_gross_margin')} AS total_margin
FROM fact_deal_delivery
WHERE is_won = true AND has_linked_project = true AND days_close_to_kickoff IS NOT NULL
GROUP BY 1 ORDER BY 1""")

FULL_CYCLE_REPS_SQL = _on_star(f"""
SELECT u.full_name AS sales_rep, u.department, u.sf_title AS role, count(*) AS total_deals,
       count_if(f.is_won) AS won_deals, {_pct1('count_if(f.is_won)', 'count_if(f.is_closed)')} AS win_rate_pct,
       count_if(f.is_won AND f.has_linked_project) AS deals_with_delivery,
       {_mean('f.margin_pct', 1, 'double', 'f.is_won AND f.has_linked_project')} AS avg_delivery_margin,
       count_if(f.is_won AND f.project_health_status = 'On Track') AS on_track_projects,
       count_if(f.is_won AND f.project_health_status LIKE 'At Risk%') AS at_risk_projects,
       {_sum0('CASE WHEN f.is_won THEN f.deal_amount ELSE 0 END')} AS total_won_revenue,
       {_sum0('CASE WHEN f.is_won THEN f.project_gross_margin ELSE 0 END')} AS total_delivery_margin
FROM fact_deal_delivery f JOIN dim_user u ON f.sales_rep_id = u.sf_user_id
GROUP BY u.full_name, u.department, u.sf_title HAVING count(*) >= 20
ORDER BY avg_delivery_margin DESC NULLS LAST, sales_rep NULLS LAST, u.department NULLS LAST, role NULLS LAST
LIMIT 15""")

CUSTOMER_VALUE_SQL = _on_star(f"""
SELECT c.account_name AS customer, c.industry, c.annual_revenue AS customer_revenue,
       c.number_of_employees AS headcount, count(DISTINCT f.opportunity_id) AS total_deals,
       count_if(f.is_won) AS won_deals,
       {_sum0('CASE WHEN f.is_won THEN f.deal_amount ELSE 0 END')} AS total_bookings,
       count_if(f.has_linked_project) AS projects_delivered,
       {_sum0('f.project_revenue')} AS total_delivery_revenue,
       {_sum0('f.project_gross_margin')} AS total_delivery_margin, {_mean('f.margin_pct', 1)} AS avg_margin_pct,
       count_if(f.project_health_status LIKE 'At Risk%') AS at_risk_projects
FROM fact_deal_delivery f JOIN dim_customer c ON f.account_id = c.account_id
WHERE f.is_won = true
GROUP BY c.account_name, c.industry, c.annual_revenue, c.number_of_employees
HAVING count(DISTINCT f.opportunity_id) >= 3
ORDER BY total_bookings DESC NULLS FIRST, customer NULLS LAST, c.industry NULLS LAST,
         customer_revenue NULLS LAST, headcount NULLS LAST
LIMIT 15""")

PRODUCT_DELIVERY_SUCCESS_SQL = _on_star(f"""
SELECT p.product_family, p.product_name, count(*) AS deals_delivered,
       {_mean('f.deal_amount', 0)} AS avg_deal_size, {_sum0('f.project_revenue')} AS total_project_revenue,
       {_mean('f.margin_pct', 1)} AS avg_margin_pct, {_mean('f.project_pct_complete', 1)} AS avg_completion_pct,
       count_if(f.project_is_over_budget) AS over_budget_count,
       {_pct1('count_if(f.project_is_over_budget)', 'count(*)')} AS over_budget_pct,
       count_if(f.project_health_status = 'On Track') AS on_track_count,
       count_if(f.project_health_status LIKE 'At Risk%') AS at_risk_count
FROM fact_deal_delivery f JOIN dim_product p ON f.primary_product_id = p.product_id
WHERE f.is_won = true AND f.has_linked_project = true
GROUP BY p.product_family, p.product_name HAVING count(*) >= 5
ORDER BY avg_margin_pct DESC NULLS FIRST, p.product_family NULLS LAST, p.product_name NULLS LAST
LIMIT 15""")

REP_LEAD_PARTNERSHIPS_SQL = _on_star(f"""
SELECT f.sales_rep_name AS sales_rep, d.top_contributor_name AS project_lead,
       d.project_status AS most_recent_status, count(*) AS deals_together,
       {_sum0('f.deal_amount')} AS total_deal_value, {_sum0('f.project_revenue')} AS total_delivery_revenue,
       {_sum0('d.gross_margin')} AS total_margin, {_mean('f.margin_pct', 1)} AS avg_margin_pct,
       {_mean('d.percentage_complete', 1)} AS avg_completion_pct,
       {_sum0('d.billable_hours')} AS total_billable_hours,
       count_if(d.health_status = 'On Track') AS on_track,
       count_if(d.health_status LIKE 'At Risk%') AS at_risk
FROM fact_deal_delivery f JOIN dim_project d ON f.workspace_id = d.workspace_id
WHERE f.is_won = true AND f.has_linked_project = true AND d.top_contributor_name IS NOT NULL
GROUP BY f.sales_rep_name, d.top_contributor_name, d.project_status HAVING count(*) >= 3
ORDER BY total_margin DESC NULLS FIRST, sales_rep NULLS LAST, project_lead NULLS LAST,
         most_recent_status NULLS LAST
LIMIT 15""")

INDUSTRY_PERFORMANCE_SQL = _on_star(f"""
SELECT c.industry, count(DISTINCT f.opportunity_id) AS opportunities, count_if(f.is_won) AS won_deals,
       {_pct1('count_if(f.is_won)', 'count_if(f.is_closed)')} AS win_rate_pct,
       {_sum0('CASE WHEN f.is_won THEN f.deal_amount ELSE 0 END')} AS total_bookings,
       count_if(f.is_won AND f.has_linked_project) AS projects_delivered,
       {_sum0('CASE WHEN f.is_won THEN f.project_revenue ELSE 0 END')} AS delivery_revenue,
       {_mean('f.margin_pct', 1, 'double', 'f.is_won AND f.has_linked_project')} AS avg_delivery_margin,
       count_if(f.is_won AND f.project_health_status = 'On Track') AS on_track_projects,
       count_if(f.is_won AND f.project_health_status LIKE 'At Risk%') AS at_risk_projects
FROM fact_deal_delivery f JOIN dim_customer c ON f.account_id = c.account_id
WHERE c.industry IS NOT NULL
GROUP BY c.industry HAVING count(*) >= 50
ORDER BY total_bookings DESC NULLS FIRST, c.industry""")

DEAL_TYPE_LIFECYCLE_SQL = _on_star(f"""
SELECT opportunity_type AS deal_type, forecast_category, count(*) AS opportunities,
       count_if(is_won) AS won_deals, {_pct1('count_if(is_won)', 'count_if(is_closed)')} AS win_rate_pct,
       {_mean('deal_amount', 0, 'double', 'is_won')} AS avg_won_deal_size,
       {_sum0('CASE WHEN is_won THEN deal_amount ELSE 0 END')} AS total_bookings,
       count_if(is_won AND has_linked_project) AS with_delivery,
       {_mean('revenue_realization_pct', 1, 'double', 'is_won AND has_linked_project')} AS avg_realization_pct,
       {_mean('margin_pct', 1, 'double', 'is_won AND has_linked_project')} AS avg_margin_pct,
       count_if(is_won AND project_is_over_budget) AS over_budget_projects
FROM fact_deal_delivery WHERE opportunity_type IS NOT NULL
GROUP BY opportunity_type, forecast_category HAVING count(*) >= 100
ORDER BY total_bookings DESC NULLS FIRST, deal_type NULLS LAST, forecast_category NULLS LAST LIMIT 15""")

# ---------------------------------------------------------------------------
# Semantic metrics
# ---------------------------------------------------------------------------

_METRICS = """
  CAST(sum(deal_amount) AS DOUBLE) AS total_deal_value,
  CAST(sum(project_revenue) AS DOUBLE) AS total_project_revenue,
  CAST(sum(project_cost) AS DOUBLE) AS total_project_cost,
  CAST(sum(project_revenue) - sum(project_cost) AS DOUBLE) AS total_gross_margin,
  CAST(avg(margin_pct) AS DOUBLE) AS avg_margin_pct,
  count(*) AS deal_count,
  sum(CASE WHEN is_won THEN 1 ELSE 0 END) AS won_deal_count,
  avg(CASE WHEN is_closed THEN CASE WHEN is_won THEN 100.0 ELSE 0.0 END END) AS win_rate_pct,
  CAST(avg(deal_amount) AS DOUBLE) AS avg_deal_size,
  CAST(sum(project_total_hours) AS DOUBLE) AS total_hours_delivered,
  CAST(avg(project_team_size) AS DOUBLE) AS avg_team_size,
  CAST(avg(days_close_to_kickoff) AS DOUBLE) AS avg_days_to_kickoff"""

METRIC_TOTALS_SQL = _on_star(f"SELECT {_METRICS} FROM fact_deal_delivery")

_CUBE = ("fiscal_year", "opportunity_type", "industry", "deal_delivery_status")

METRIC_CUBE_SQL = _on_star(f"""
SELECT concat_ws(',', {", ".join(f"CASE WHEN grouping({d}) = 0 THEN '{d}' END" for d in _CUBE)}) AS grouped_by,
       {", ".join(_CUBE)}, {_METRICS}
FROM fact_deal_delivery GROUP BY CUBE ({", ".join(_CUBE)})""")

METRICS_BY_TIME_DIMENSION_SQL = _on_star(
    f"SELECT CAST(deal_close_date AS DATE) AS period, {_METRICS} FROM fact_deal_delivery GROUP BY 1"
)

_FILTERS = [
    ("won_deals", "is_won = true"),
    ("open_deals", "is_closed = false"),
    ("lost_deals", "is_closed = true AND is_won = false"),
    ("has_project", "has_linked_project = true"),
    ("at_risk_projects", "project_health_status LIKE 'At Risk%'"),
    ("profitable_projects", "margin_pct > 0"),
    ("new_business", "opportunity_type = 'New Business'"),
    ("renewals", "opportunity_type = 'Renewal'"),
]

METRICS_BY_NAMED_FILTER_SQL = _on_star(
    "\nUNION ALL\n".join(
        f"SELECT '{name}' AS filter_name, {_METRICS} FROM fact_deal_delivery WHERE {cond}"
        for name, cond in _FILTERS
    )
)

SEMANTIC_STAR_JOIN_SQL = _on_star("""
SELECT f.opportunity_id, f.workspace_id, c.annual_revenue AS customer_annual_revenue,
       u.department AS rep_department, p.product_family AS product_family_dim,
       d.health_status AS project_health_dim
FROM fact_deal_delivery f
LEFT JOIN dim_customer c ON f.account_id = c.account_id
LEFT JOIN dim_user u ON f.sales_rep_id = u.sf_user_id
LEFT JOIN dim_product p ON f.primary_product_id = p.product_id
LEFT JOIN dim_project d ON f.workspace_id = d.workspace_id""")


def _integrity(rel: str, fact_key: str, dim: str, dim_key: str) -> str:
    return f"""SELECT '{rel}' AS relationship, count(*) AS fact_rows,
       count_if(f.{fact_key} IS NULL) AS null_keys,
       count_if(f.{fact_key} IN (SELECT {dim_key} FROM {dim})) AS matched_rows,
       count_if(f.{fact_key} IS NOT NULL AND f.{fact_key} NOT IN (SELECT {dim_key} FROM {dim} WHERE {dim_key} IS NOT NULL)) AS unmatched_rows,
       (SELECT count(*) FROM (SELECT {dim_key} FROM {dim} WHERE {dim_key} IS NOT NULL
                              GROUP BY {dim_key} HAVING count(*) > 1)) AS duplicate_dim_keys
FROM fact_deal_delivery f"""


RELATIONSHIP_INTEGRITY_SQL = _on_star("\nUNION ALL\n".join([
    _integrity("customer", "account_id", "dim_customer", "account_id"),
    _integrity("sales_rep", "sales_rep_id", "dim_user", "sf_user_id"),
    _integrity("primary_product", "primary_product_id", "dim_product", "product_id"),
    _integrity("project", "workspace_id", "dim_project", "workspace_id"),
]))

SEMANTIC_METRICS_SQL = _on_star("""
SELECT c.industry, f.opportunity_type,
       CAST(sum(f.deal_amount) AS DOUBLE) AS total_deal_value, count(*) AS deal_count,
       sum(CASE WHEN f.is_won THEN 1 ELSE 0 END) AS won_deal_count,
       avg(CASE WHEN f.is_closed THEN CASE WHEN f.is_won THEN 100.0 ELSE 0.0 END END) AS win_rate_pct,
       CAST(avg(f.margin_pct) AS DOUBLE) AS avg_margin_pct
FROM fact_deal_delivery f LEFT JOIN dim_customer c ON f.account_id = c.account_id
WHERE f.has_linked_project = true
GROUP BY c.industry, f.opportunity_type""")

SEMANTIC_SYNONYMS_SQL = _on_star("""
SELECT industry, opportunity_type, CAST(sum(deal_amount) AS DOUBLE) AS total_deal_value,
       count(*) AS deal_count
FROM fact_deal_delivery GROUP BY industry, opportunity_type""")

# ---------------------------------------------------------------------------
# Per-row rules
# ---------------------------------------------------------------------------

DEAL_DELIVERY_STATUS_SQL = _on_star(
    "SELECT opportunity_id, workspace_id, deal_delivery_status FROM fact_deal_delivery")
DEAL_HEALTH_STATUS_SQL = _on_star(
    "SELECT opportunity_id, workspace_id, project_health_status FROM fact_deal_delivery")
DEAL_REALIZATION_MARGIN_SQL = _on_star(
    "SELECT opportunity_id, workspace_id, revenue_realization_pct, margin_pct FROM fact_deal_delivery")
DEAL_DELIVERY_TIMING_SQL = _on_star(f"""
SELECT opportunity_id, workspace_id, days_close_to_kickoff, planned_project_duration_days,
       {_handoff('days_close_to_kickoff')} AS handoff_speed
FROM fact_deal_delivery""")
PROJECT_HEALTH_SQL = _on_star("SELECT * FROM project_health")

# ---------------------------------------------------------------------------
# Audits and hierarchies
# ---------------------------------------------------------------------------

CROSS_SYSTEM_LINK_AUDIT_SQL = _on_star("""
, classified AS (
  SELECT w.workspace_id, w.linked_opportunity_id AS link,
         CASE WHEN w.linked_opportunity_id IS NULL THEN 'no_link'
              WHEN w.linked_opportunity_id IN (SELECT opportunity_id FROM stg_opportunity) THEN 'matched'
              WHEN length(w.linked_opportunity_id) = 15 AND w.linked_opportunity_id IN
                   (SELECT substr(opportunity_id, 1, 15) FROM stg_opportunity) THEN 'short_id'
              ELSE 'unmatched' END AS outcome
  FROM stg_workspace w
), outcomes(outcome, o) AS (VALUES ('no_link', 0), ('matched', 1), ('short_id', 2), ('unmatched', 3))
SELECT o.outcome, (SELECT count(*) FROM classified c WHERE c.outcome = o.outcome) AS workspaces,
       CASE WHEN o.outcome = 'matched' THEN (SELECT count(*) FROM (SELECT link FROM classified
            WHERE outcome = 'matched' GROUP BY link HAVING count(*) >= 2)) ELSE 0 END AS deals_with_two_or_more
FROM outcomes o ORDER BY o.o""".replace("\n, classified", ", classified", 1))

ACCOUNT_ULTIMATE_PARENT_SQL = _on_star("""
, walk AS (
  WITH RECURSIVE w(start_id, cur, depth, path) AS (
    SELECT account_id, account_id, 0, [account_id] FROM stg_account
    UNION ALL
    SELECT w.start_id, p.account_id, w.depth + 1, list_append(w.path, p.account_id)
    FROM w JOIN stg_account a ON a.account_id = w.cur JOIN stg_account p ON p.account_id = a.parent_account_id
    WHERE NOT list_contains(w.path, p.account_id)
  ) SELECT * FROM w
), last_step AS (
  SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY start_id ORDER BY depth DESC) = 1
)
SELECT l.start_id AS account_id,
       CASE WHEN looped THEN NULL ELSE l.cur END AS ultimate_parent_id,
       CASE WHEN looped THEN NULL ELSE CAST(l.depth AS INTEGER) END AS depth,
       looped AS in_loop
FROM (SELECT l.*, coalesce(list_contains(l.path, a.parent_account_id)
             AND a.parent_account_id IN (SELECT account_id FROM stg_account), false) AS looped
      FROM last_step l JOIN stg_account a ON a.account_id = l.cur) l""".replace("\n, walk", ", walk", 1))

MANAGER_CHAIN_SQL = _on_star("""
, walk AS (
  WITH RECURSIVE w(start_id, cur, depth, path) AS (
    SELECT sf_user_id, sf_user_id, 0, [sf_user_id] FROM stg_crm_user
    UNION ALL
    SELECT w.start_id, m.sf_user_id, w.depth + 1, list_append(w.path, m.sf_user_id)
    FROM w JOIN stg_crm_user u ON u.sf_user_id = w.cur
    JOIN stg_crm_user m ON m.sf_user_id = u.manager_id AND u.manager_id <> u.sf_user_id
    WHERE NOT list_contains(w.path, m.sf_user_id)
  ) SELECT * FROM w
), last_step AS (
  SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY start_id ORDER BY depth DESC) = 1
)
SELECT l.start_id AS sf_user_id,
       CASE WHEN looped THEN NULL ELSE l.cur END AS top_manager_id,
       CASE WHEN looped THEN NULL ELSE CAST(l.depth AS INTEGER) END AS depth,
       looped AS in_loop
FROM (SELECT l.*, coalesce(u.manager_id <> u.sf_user_id AND list_contains(l.path, u.manager_id), false) AS looped
      FROM last_step l JOIN stg_crm_user u ON u.sf_user_id = l.cur) l""".replace("\n, walk", ", walk", 1))

PARENT_ACCOUNT_BOOKINGS_SQL = ACCOUNT_ULTIMATE_PARENT_SQL.replace(
    "SELECT l.start_id AS account_id,", ", families AS (SELECT l.start_id AS account_id,", 1
) + """)
SELECT f.ultimate_parent_id, a.account_name AS parent_name, count(DISTINCT f.account_id) AS accounts,
       count(o.opportunity_id) AS deals, count_if(o.is_won) AS won_deals,
       CAST(coalesce(sum(CASE WHEN o.is_won THEN o.amount END), 0) AS DECIMAL(38,2)) AS won_amount,
       CAST(coalesce(sum(CASE WHEN o.is_closed = false THEN o.amount END), 0) AS DECIMAL(38,2)) AS open_pipeline
FROM families f LEFT JOIN stg_opportunity o ON o.account_id = f.account_id
JOIN stg_account a ON a.account_id = f.ultimate_parent_id
WHERE f.ultimate_parent_id IS NOT NULL
GROUP BY f.ultimate_parent_id, a.account_name"""

IDENTITY_MATCH_SUMMARY_SQL = _on_star("""
, dropped AS (
  SELECT ml_user_id FROM stg_psa_user
  WHERE ml_user_id NOT IN (SELECT ml_user_id FROM identities WHERE ml_user_id IS NOT NULL)
), people AS (
  SELECT match_status, ml_user_id FROM identities
  UNION ALL SELECT 'Dropped', ml_user_id FROM dropped
), statuses(match_status, o) AS (
  VALUES ('Matched', 0), ('Salesforce Only', 1), ('Mavenlink Only', 2), ('Dropped', 3)
)
SELECT s.match_status, count(p.match_status) AS people,
       CAST(coalesce(sum(u.total_hours), 0) AS DECIMAL(38,6)) AS psa_hours
FROM statuses s LEFT JOIN people p ON p.match_status = s.match_status
LEFT JOIN utilization u ON u.user_id = p.ml_user_id
GROUP BY s.match_status, s.o ORDER BY s.o""".replace("\n, dropped", ", dropped", 1))


def _mart_grain() -> str:
    checks = [
        ("fact_rows",
         "(SELECT sum(greatest(1, (SELECT count(*) FROM stg_workspace w WHERE w.linked_opportunity_id = o.opportunity_id))) FROM stg_opportunity o)",
         "(SELECT count(*) FROM fact_deal_delivery)"),
        ("fact_deals", "(SELECT count(*) FROM stg_opportunity)",
         "(SELECT count(DISTINCT opportunity_id) FROM fact_deal_delivery)"),
    ]
    for name, mart, key in (("dim_customer_key", "dim_customer", "account_id"),
                            ("dim_product_key", "dim_product", "product_id"),
                            ("dim_project_key", "dim_project", "workspace_id"),
                            ("dim_user_key", "dim_user", "sf_user_id")):
        checks.append((name, f"(SELECT count({key}) FROM {mart})", f"(SELECT count(DISTINCT {key}) FROM {mart})"))
    rows = "\nUNION ALL\n".join(
        f"SELECT '{n}' AS check_name, CAST({e} AS BIGINT) AS expected, CAST({a} AS BIGINT) AS actual"
        for n, e, a in checks
    )
    return _on_star(f"SELECT check_name, expected, actual, expected = actual AS passed FROM ({rows})")


MART_GRAIN_CHECK_SQL = _mart_grain()


def _key_audit() -> str:
    flags = {
        "crm_record_type": None, "crm_account": "is_deleted", "crm_user": None,
        "crm_product": "is_deleted", "crm_opportunity": "is_deleted",
        "crm_opportunity_line_item": "is_deleted", "psa_user": "_fivetran_deleted",
        "psa_workspace": "_fivetran_deleted", "psa_time_entry": "_fivetran_deleted",
        "psa_story": "_fivetran_deleted",
    }
    parts = []
    for t, flag in flags.items():
        deleted = f"count_if({flag} = true)" if flag else "0"
        nulls = f"count_if({flag} IS NULL)" if flag else "0"
        parts.append(f"""SELECT '{t}' AS table_name, count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
       count_if(id IS NULL) AS null_ids, count(*) - count_if(id IS NULL) - count(DISTINCT id) AS repeated_id_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS exact_copy_rows,
       CAST({deleted} AS BIGINT) AS deleted_rows, CAST({nulls} AS BIGINT) AS null_flag_rows
FROM {t}""")
    return "\nUNION ALL\n".join(parts)


SOURCE_KEY_AUDIT_SQL = _key_audit()

# ---------------------------------------------------------------------------
# Streams: the final state once every landed row has arrived
# ---------------------------------------------------------------------------

_LATEST_ENTRIES = """
WITH latest AS (
  SELECT * FROM psa_time_entry
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY _fivetran_synced DESC) = 1
), counted AS (SELECT * FROM latest WHERE _fivetran_deleted = false)"""

TIME_ENTRY_STREAM_TOTALS_SQL = _LATEST_ENTRIES + f"""
SELECT workspace_id, count(*) AS entries, sum(time_in_minutes) AS total_minutes,
       coalesce(sum(CASE WHEN billable THEN time_in_minutes END), 0) AS billable_minutes,
       coalesce(sum(CASE WHEN billable = false THEN time_in_minutes END), 0) AS non_billable_minutes,
       {_ratio('sum(time_in_minutes * rate_in_cents)', '6000', 2)} AS total_revenue,
       min(date_performed) AS first_date, max(date_performed) AS last_date
FROM counted GROUP BY workspace_id"""

WORKSPACE_DAILY_HOURS_STREAM_SQL = _LATEST_ENTRIES + f"""
SELECT workspace_id, date_performed, count(*) AS entries,
       {_ratio('sum(time_in_minutes)', '60', 2)} AS hours,
       coalesce({_ratio('sum(CASE WHEN billable THEN time_in_minutes END)', '60', 2)}, 0) AS billable_hours,
       count(DISTINCT user_id) AS contributors
FROM counted GROUP BY workspace_id, date_performed"""

DEAL_STREAM_UPSERT_SQL = f"WITH {STAGING_CTES}\nSELECT * FROM stg_opportunity"

STAR_REFRESH_SQL = _on_star("""
SELECT 'dim_customer' AS mart_name, count(*) AS row_count FROM dim_customer
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_user', count(*) FROM dim_user
UNION ALL SELECT 'dim_project', count(*) FROM dim_project
UNION ALL SELECT 'fact_deal_delivery', count(*) FROM fact_deal_delivery""")


TIME_TO_CLOSE_CURVE_SQL = _on_star("""
, seen AS (
    SELECT opportunity_type, coalesce(is_closed AND close_date <= DATE '2026-06-30', false) AS ended, coalesce(is_won, false) AS won,
           created_date::DATE AS created, close_date
    FROM stg_opportunity WHERE created_date::DATE <= DATE '2026-06-30'),
lasted AS (SELECT *, greatest(0, CASE WHEN ended THEN close_date ELSE DATE '2026-06-30' END - created) AS days FROM seen),
steps AS (
    SELECT e.opportunity_type, e.days, count(DISTINCT a.rowid_) AS at_risk, any_value(e.closed) AS closed, any_value(e.won) AS won
    FROM (SELECT opportunity_type, days, count(*) AS closed, count(*) FILTER (won) AS won FROM lasted WHERE ended GROUP BY ALL) e
    JOIN (SELECT *, row_number() OVER () AS rowid_ FROM lasted) a
      ON a.opportunity_type IS NOT DISTINCT FROM e.opportunity_type AND a.days >= e.days
    GROUP BY e.opportunity_type, e.days),
curve AS (SELECT *, product(1 - closed / at_risk) OVER (PARTITION BY opportunity_type ORDER BY days) AS open_share FROM steps),
gains AS (SELECT *, won / at_risk * coalesce(lag(open_share) OVER (PARTITION BY opportunity_type ORDER BY days), 1) AS gain FROM curve)
SELECT opportunity_type, days, at_risk, closed, won, open_share, sum(gain) OVER (PARTITION BY opportunity_type ORDER BY days) AS won_share FROM gains""")
LEAD_PEAK_PROJECTS_SQL = _on_star("""
, led AS (SELECT top_contributor_name AS lead, first_time_entry_date AS a, last_time_entry_date AS b FROM dim_project WHERE top_contributor_name IS NOT NULL),
days AS (SELECT lead, d, count(*) AS n FROM (SELECT lead, unnest(generate_series(a, b, INTERVAL 1 DAY))::DATE AS d FROM led) GROUP BY lead, d),
peaks AS (SELECT lead, max(n) AS peak FROM days GROUP BY lead)
SELECT p.lead, (SELECT count(*) FROM led l WHERE l.lead = p.lead), peak, min(d), max(d), count(*)
FROM peaks p JOIN days USING (lead) WHERE n = peak GROUP BY p.lead, peak""")

DEAL_LINE_RECONCILIATION_SQL = _on_star("""
SELECT d.opportunity_id, d.amount, count(l.line_item_id), coalesce(sum(l.total_price), 0) AS line_total,
       d.amount - coalesce(sum(l.total_price), 0) AS amount_gap
FROM stg_opportunity d LEFT JOIN stg_line_item l USING (opportunity_id) GROUP BY d.opportunity_id, d.amount""")

PRODUCTS_SOLD_TOGETHER_SQL = _on_star("""
SELECT p.a, p.b, x.product_name, y.product_name, p.n, p.na, p.nb, p.n * p.total / (p.na * p.nb) AS lift
FROM (
  WITH basket AS (
    SELECT DISTINCT opportunity_id AS deal, product_id AS product FROM stg_line_item
    WHERE product_id IS NOT NULL AND opportunity_id IN (SELECT opportunity_id FROM stg_opportunity WHERE is_won))
  SELECT s.product AS a, t.product AS b, count(*) AS n,
         (SELECT count(*) FROM basket WHERE product = s.product) AS na,
         (SELECT count(*) FROM basket WHERE product = t.product) AS nb,
         CAST((SELECT count(DISTINCT deal) FROM basket) AS DOUBLE) AS total
  FROM basket s JOIN basket t ON s.deal = t.deal AND s.product < t.product GROUP BY s.product, t.product) p
LEFT JOIN stg_product x ON x.product_id = p.a LEFT JOIN stg_product y ON y.product_id = p.b""")

MONTHLY_DELIVERY_BACKLOG_SQL = _on_star(f"""
SELECT CAST(month AS DATE), count(won), coalesce(sum(amount), 0), {_r("coalesce(sum(hours), 0)", 2, "decimal")},
       {_r("coalesce(sum(revenue), 0)", 2, "decimal")},
       {_r("sum(coalesce(sum(amount), 0) - coalesce(sum(revenue), 0)) OVER (ORDER BY month)", 2, "decimal")}
FROM (
  WITH won AS (SELECT * FROM stg_opportunity WHERE is_won), event AS (
    SELECT close_date AS day, 1 AS won, amount, NULL AS hours, NULL AS revenue FROM won
    UNION ALL
    SELECT date_performed, NULL, NULL, time_in_hours, revenue_dollars FROM stg_time_entry WHERE workspace_id IN (
      SELECT workspace_id FROM stg_workspace WHERE linked_opportunity_id IN (SELECT opportunity_id FROM won)))
  SELECT month, e.* FROM (SELECT unnest(generate_series(date_trunc('month', min(day)), date_trunc('month', max(day)), INTERVAL 1 MONTH)) AS month FROM event)
  LEFT JOIN event e ON date_trunc('month', e.day) = month)
GROUP BY month""")

_UNBILLED_WORTH = "coalesce(time_in_minutes * rate_in_cents, 0)"


def _unbilled(low: int, high: int) -> str:
    within = f"date_diff('day', date_performed, {AS_OF}) BETWEEN {low} AND {high}"
    return _ratio(f"sum(CASE WHEN {within} THEN {_UNBILLED_WORTH} ELSE 0 END)", "6000", 2)


UNBILLED_TIME_AGING_SQL = _on_star(f"""
SELECT e.workspace_id, w.project_name, a.account_name, e.hours, e.revenue, e.r30, e.r60, e.r90, e.older, e.oldest
FROM (
  SELECT workspace_id, {_ratio("sum(time_in_minutes)", "60", 2)} AS hours, {_unbilled(0, 1000000)} AS revenue, {_unbilled(0, 30)} AS r30,
         {_unbilled(31, 60)} AS r60, {_unbilled(61, 90)} AS r90, {_unbilled(91, 1000000)} AS older, min(date_performed) AS oldest
  FROM (SELECT * FROM psa_time_entry QUALIFY row_number() OVER (PARTITION BY id ORDER BY _fivetran_synced DESC) = 1)
  WHERE NOT _fivetran_deleted AND billable AND approved AND NOT is_invoiced AND date_performed <= {AS_OF}
  GROUP BY workspace_id) e
LEFT JOIN stg_workspace w USING (workspace_id)
LEFT JOIN stg_opportunity d ON d.opportunity_id = w.linked_opportunity_id
LEFT JOIN stg_account a ON a.account_id = d.account_id""")

SALES_TEAM_BOOKINGS_SQL = _on_star("""
SELECT t.manager, any_value(m.full_name), any_value(r.reports), count(DISTINCT t.member), count(d.opportunity_id),
       count(CASE WHEN d.is_won THEN 1 END), coalesce(sum(CASE WHEN d.is_won THEN d.amount END), 0),
       coalesce(sum(CASE WHEN NOT d.is_closed THEN d.amount END), 0)
FROM (
  WITH RECURSIVE team(manager, member) AS (
    SELECT sf_user_id, sf_user_id FROM stg_crm_user
    UNION
    SELECT t.manager, u.sf_user_id FROM team t JOIN stg_crm_user u ON u.manager_id = t.member)
  SELECT * FROM team) t
JOIN stg_crm_user m ON m.sf_user_id = t.manager
JOIN (SELECT manager_id, count(*) AS reports FROM stg_crm_user WHERE manager_id <> sf_user_id GROUP BY manager_id) r ON r.manager_id = t.manager
LEFT JOIN stg_opportunity d ON d.owner_id = t.member
GROUP BY t.manager""")

METRICS_BY_DIMENSION_DATE_SQL = _on_star(f"""
SELECT c.period, {_METRICS} FROM fact_deal_delivery f
LEFT JOIN (SELECT account_id AS customer, CAST(created_date AS DATE) AS period FROM dim_customer) c ON c.customer = f.account_id
GROUP BY c.period""")


def _layer(select: str) -> str:
    return _on_star(select)


REFERENCE_SQL: dict[str, str] = {
    **{name: _layer(f"SELECT * FROM {name}") for name in (
        "stg_account", "stg_opportunity", "stg_line_item", "stg_product", "stg_crm_user",
        "stg_workspace", "stg_time_entry", "stg_story", "stg_psa_user",
        "dim_customer", "dim_product", "dim_user", "dim_project", "fact_deal_delivery")},
    "line_item_totals": _layer(
        "SELECT opportunity_id, line_item_count, unique_products, unique_product_families, "
        "total_line_item_value, total_quantity, avg_unit_price, avg_discount_pct, largest_line_item_value, "
        "smallest_line_item_value, all_product_families FROM line_summary"),
    "primary_product": _layer(
        "SELECT opportunity_id, primary_product_id, primary_product_name, primary_product_family, "
        "primary_product_value, primary_product_value_pct FROM line_summary"),
    "workspace_time_totals": _layer("SELECT * FROM time_totals"),
    "workspace_top_contributor": _layer("SELECT * FROM top_contributor"),
    "story_summary": _layer("SELECT * FROM story_totals"),
    "account_deal_stats": _layer("SELECT * FROM account_stats"),
    "product_sales_stats": _layer("SELECT * FROM product_stats"),
    "user_utilization": _layer("SELECT * FROM utilization"),
    "user_identity_match": _layer("SELECT * FROM identities"),
    "identity_match_summary": IDENTITY_MATCH_SUMMARY_SQL,
    "project_health": PROJECT_HEALTH_SQL,
    "deal_delivery_status": DEAL_DELIVERY_STATUS_SQL,
    "deal_health_status": DEAL_HEALTH_STATUS_SQL,
    "deal_realization_margin": DEAL_REALIZATION_MARGIN_SQL,
    "deal_delivery_timing": DEAL_DELIVERY_TIMING_SQL,
    "rep_sales_performance": REP_SALES_PERFORMANCE_SQL,
    "product_sales_performance": PRODUCT_SALES_PERFORMANCE_SQL,
    "delivery_by_status": DELIVERY_BY_STATUS_SQL,
    "lead_productivity": LEAD_PRODUCTIVITY_SQL,
    "revenue_leakage": REVENUE_LEAKAGE_SQL,
    "handoff_efficiency": HANDOFF_EFFICIENCY_SQL,
    "full_cycle_reps": FULL_CYCLE_REPS_SQL,
    "customer_value": CUSTOMER_VALUE_SQL,
    "product_delivery_success": PRODUCT_DELIVERY_SUCCESS_SQL,
    "rep_lead_partnerships": REP_LEAD_PARTNERSHIPS_SQL,
    "industry_performance": INDUSTRY_PERFORMANCE_SQL,
    "deal_type_lifecycle": DEAL_TYPE_LIFECYCLE_SQL,
    "metric_totals": METRIC_TOTALS_SQL,
    "metrics_by_time_dimension": METRICS_BY_TIME_DIMENSION_SQL,
    "metrics_by_named_filter": METRICS_BY_NAMED_FILTER_SQL,
    "semantic_star_join": SEMANTIC_STAR_JOIN_SQL,
    "semantic_metrics": SEMANTIC_METRICS_SQL,
    "semantic_synonyms": SEMANTIC_SYNONYMS_SQL,
    "relationship_integrity": RELATIONSHIP_INTEGRITY_SQL,
    "cross_system_link_audit": CROSS_SYSTEM_LINK_AUDIT_SQL,
    "source_key_audit": SOURCE_KEY_AUDIT_SQL,
    "mart_grain_check": MART_GRAIN_CHECK_SQL,
    "account_ultimate_parent": ACCOUNT_ULTIMATE_PARENT_SQL,
    "parent_account_bookings": PARENT_ACCOUNT_BOOKINGS_SQL,
    "manager_chain": MANAGER_CHAIN_SQL,
    "time_entry_stream_totals": TIME_ENTRY_STREAM_TOTALS_SQL,
    "workspace_daily_hours_stream": WORKSPACE_DAILY_HOURS_STREAM_SQL,
    "deal_stream_upsert": DEAL_STREAM_UPSERT_SQL,
    "star_refresh": STAR_REFRESH_SQL,
    "star_incremental_refresh": STAR_REFRESH_SQL,
    "metric_cube": METRIC_CUBE_SQL,
    "time_to_close_curve": TIME_TO_CLOSE_CURVE_SQL,
    "lead_peak_projects": LEAD_PEAK_PROJECTS_SQL,
    "deal_line_reconciliation": DEAL_LINE_RECONCILIATION_SQL,
    "products_sold_together": PRODUCTS_SOLD_TOGETHER_SQL,
    "monthly_delivery_backlog": MONTHLY_DELIVERY_BACKLOG_SQL,
    "unbilled_time_aging": UNBILLED_TIME_AGING_SQL,
    "sales_team_bookings": SALES_TEAM_BOOKINGS_SQL,
    "metrics_by_dimension_date": METRICS_BY_DIMENSION_DATE_SQL,
}
