"""Staging, rollups, identities and marts on a few made-up raw rows whose results are
worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest

from closeloop.plans import identity
from closeloop.plans.semantic import metric_columns
from closeloop.plans.star import Star
from closeloop.sources.schemas import DELETE_FLAGS, RAW_SCHEMAS

DAY = dt.date(2025, 3, 3)


def line(key, deal, product, price):
    return {"id": key, "opportunity_id": deal, "product_2_id": product, "total_price": None if price is None else D(price)}


def deal(key, account, closed, won):
    return {"id": key, "account_id": account, "is_closed": closed, "is_won": won, "amount": D(100), "record_type_id": "r"}


def entry(key, workspace, user, minutes, billable=True):
    return {"id": key, "workspace_id": workspace, "user_id": user, "time_in_minutes": minutes, "billable": billable, "date_performed": DAY,
            "rate_in_cents": 10000, "cost_rate_in_cents": 4000}


ROWS = {
    "crm_record_type": [{"id": "r", "name": "Booking"}, {"id": "s", "name": "booking"}],
    "crm_account": [{"id": "a"}, {"id": "b"}, {"id": "gone", "is_deleted": True}, {"id": "unknown", "is_deleted": None}, {"id": "idle"}],
    "crm_product": [{"id": "p1", "name": "One", "family": "B"}, {"id": "p2", "name": "Two", "family": "A"}, {"id": "p3", "family": "B"}, {"id": "p4"}, {"id": "unsold"}],
    "crm_opportunity": [deal("d1", "a", True, True), deal("d2", "a", True, False), deal("d3", "a", False, True), deal("d4", "b", True, True), deal("d5", "b", True, True),
                        deal("other", "a", True, True) | {"record_type_id": "s"}],
    "crm_opportunity_line_item": [line("1", "d1", "p1", 100), line("2", "d1", "p1", 50), line("3", "d1", "p2", 120), line("4", "d2", "p1", None), line("5", "d2", "p2", 10),
                                  line("6", "d3", None, 90), line("7", "d3", "p2", 10), *(line(f"8{p}", "d4", p, 1) for p in ("p1", "p2", "p3", "p4")), line("9", "d5", "p4", 1)],
    "crm_user": [{"id": "U1", "email": "A@x", "is_active": False}, {"id": "U2", "email": "a@x", "is_active": True}, {"id": "U3"}],
    "psa_user": [{"id": 9, "email_address": "a@X"}, {"id": 10, "email_address": "a@x"}, {"id": 11, "email_address": "b@x"}, {"id": 12}, {"id": 1, "full_name": "Lee"}],
    "psa_workspace": [{"id": 1, "custom_opportunity_id_from_salesforce_": "d1", "status_key": 1}, {"id": 2, "custom_opportunity_id_from_salesforce_": "d1", "archived": True},
                      {"id": 3, "status_key": 9}, {"id": 4, "custom_opportunity_id_from_salesforce_": "d4", "status_key": 2, "due_date": DAY, "price_in_cents": 500,
                                                   "budget_used_in_cents": 500, "percentage_complete": 25}],
    "psa_time_entry": [entry(1, 1, 1, 180), entry(2, 1, 1, 180), entry(3, 1, 2, 300), entry(4, 2, 1, 180), entry(5, 2, 1, 180), entry(6, 2, 2, 300), entry(7, 2, None, 60),
                       entry(8, 3, 1, 60), entry(9, 3, 1, 60, False), entry(10, 3, 1, 60, None), entry(11, 3, 1, 999) | {"_fivetran_deleted": None}],
    "psa_story": [],
}


class MadeTables:
    def __init__(self, spark):
        self.spark = spark

    def table(self, name):
        flag = {DELETE_FLAGS[name]: False} if DELETE_FLAGS[name] else {}
        rows = [tuple((flag | row).get(column) for column in RAW_SCHEMAS[name].names) for row in ROWS[name]]
        return self.spark.createDataFrame(rows, RAW_SCHEMAS[name])


@pytest.fixture(scope="module")
def star(spark):
    return Star(MadeTables(spark), dt.date(2025, 6, 1))


def by(frame, key, *columns):
    return {r[0]: tuple(r[1:]) for r in frame.select(key, *columns).collect()}


def test_only_rows_marked_live_are_staged(star):
    assert set(by(star.stg_account, "account_id")) == {"a", "b", "idle"}
    assert set(by(star.stg_opportunity, "opportunity_id")) == {"d1", "d2", "d3", "d4", "d5"}
    assert by(star.stg_workspace, "workspace_id", "project_status") == {1: ("active",), 2: ("archived",), 3: ("unknown",), 4: ("on hold",)}


def test_lines_of_a_repeated_product_count_once_per_line_of_it(star):
    totals = by(star.line_item_totals, "opportunity_id", "line_item_count", "unique_products", "total_line_item_value", "largest_line_item_value", "all_product_families")
    assert totals == {"d1": (3, 2, 420, 120, "A, B"), "d2": (2, 2, 10, 10, "A, B"), "d3": (2, 1, 100, 90, "A"), "d4": (4, 4, 4, 1, "A, B"), "d5": (1, 1, 1, 1, "")}


def test_a_line_without_price_or_product_can_be_the_primary_one(star):
    found = by(star.primary_product, "opportunity_id", "primary_product_id", "primary_product_name", "primary_product_value", "primary_product_value_pct")
    assert found["d1"] == ("p2", "Two", 120, D("28.57"))
    assert found["d2"] == ("p1", "One", None, None)
    assert found["d3"] == (None, None, None, None)


def test_time_totals_and_lead(star):
    totals = by(star.workspace_time_totals, "workspace_id", "total_hours", "billable_hours", "non_billable_hours", "total_revenue", "total_cost", "gross_margin",
                "billability_pct", "span_days", "unique_contributors")
    assert totals[3] == (3, 1, 1, 300, 120, 180, D("33.33"), 1, 1)
    assert totals[2][0] == 12 and totals[2][-1] == 2
    leads = by(star.workspace_top_contributor, "workspace_id", "top_contributor_name", "top_contributor_hours")
    assert leads == {1: ("Lee", 6), 2: (None, None), 3: ("Lee", 3)}


def test_people_match_by_address_in_any_case(star):
    found = {(r.sf_user_id, r.ml_user_id) for r in star.user_identity_match.collect()}
    assert found == {("U2", 9), ("U3", None), (None, 11)}


def test_customers_and_products_without_deals(star):
    customers = by(star.dim_customer, "account_id", "total_opportunities", "total_won_revenue", "avg_won_deal_size", "win_rate_pct")
    assert customers == {"a": (3, 200, 100, 100), "b": (2, 200, 100, 100), "idle": (0, 0, None, None)}
    assert by(star.dim_product, "product_id", "times_sold", "total_revenue", "avg_selling_price")["unsold"] == (0, 0, None)


def test_a_deal_has_a_row_per_project(star):
    fact = star.fact_deal_delivery
    rows = fact.where("opportunity_id = 'd1'").select("workspace_id", "deal_amount").collect()
    assert sorted(tuple(r) for r in rows) == [(1, 100), (2, 100)]
    alone = by(fact.where("opportunity_id = 'd5'"), "opportunity_id", "deal_delivery_status", "project_health_status", "project_revenue", "revenue_realization_pct", "margin_pct")
    assert alone == {"d5": ("Won - No Project", "No Project", 0, 0, None)}


def test_project_and_deal_judge_health_by_their_own_rules(star):
    assert by(star.dim_project, "workspace_id", "health_status", "is_overdue")[4] == ("At Risk - Overdue", False)
    assert by(star.fact_deal_delivery, "workspace_id", "project_health_status")[4] == ("On Track",)


def test_metric_win_rate_counts_only_closed_deals(star):
    """The customer dimension divides all won deals by the closed ones; the metric does not."""
    deals = star.fact_deal_delivery.where("opportunity_id IN ('d2', 'd3', 'd5')")
    assert deals.agg(metric_columns()["win_rate_pct"]).first()[0] == 50


def test_addresses_match_character_by_character(spark):
    rows = spark.createDataFrame([("İa@x",), ("ia@x",), ("IA@X",), ("ΟΔΟΣ@x",), ("οδοσ@x",)], "email string")
    assert {r[0] for r in rows.select(identity.email_key("email")).collect()} == {"ia@x", "οδοσ@x"}
