"""The semantic model: named fields, metrics, filters and relationships.

The model describes the marts for people who ask questions: the fact
(``deals``) and four dimensions, the many-to-one relationships from the fact
to each dimension, twelve named metrics and eight named filters, and synonyms
for field and table names. A semantic query is plain DataFrame composition:
resolve names to columns, left-join only the dimensions the query names,
filter, group and aggregate. There is no query language of its own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closeloop.functions import numeric as N
from closeloop.plans.marts import MEASURE_COLUMNS
from closeloop.functions.rules import is_at_risk
from closeloop.plans.star import Star

FACT = "fact"

# Logical tables: name -> (mart attribute on Star, key column, synonyms).
TABLES: dict[str, tuple[str, str, tuple[str, ...]]] = {
    FACT: ("fact_deal_delivery", "opportunity_id",
           ("deals", "opportunities", "sales", "deal_delivery", "profitability")),
    "customer": ("dim_customer", "account_id", ("customers", "accounts", "clients", "companies")),
    "user": ("dim_user", "sf_user_id", ("users", "employees", "reps", "consultants")),
    "product": ("dim_product", "product_id", ("products", "offerings", "skus")),
    "project": ("dim_project", "workspace_id", ("projects", "workspaces", "engagements")),
}

# Declared many-to-one left relationships: name -> (fact key, table, dimension key).
RELATIONSHIPS: dict[str, tuple[str, str, str]] = {
    "customer": ("account_id", "customer", "account_id"),
    "sales_rep": ("sales_rep_id", "user", "sf_user_id"),
    "primary_product": ("primary_product_id", "product", "product_id"),
    "project": ("workspace_id", "project", "workspace_id"),
}
_REL_OF_TABLE = {table: rel for rel, (_, table, _) in RELATIONSHIPS.items()}

# Field synonyms of the semantic model, per table: field -> its synonyms.
FIELD_SYNONYMS: dict[str, dict[str, tuple[str, ...]]] = {
    FACT: {
        "opportunity_id": ("deal_id", "opp_id"),
        "workspace_id": ("project_id",),
        "account_id": ("customer_id",),
        "sales_rep_id": ("owner_id",),
        "opportunity_name": ("deal_name",),
        "stage_name": ("sales_stage", "pipeline_stage"),
        "opportunity_type": ("deal_type",),
        "lead_source": ("source", "channel"),
        "fiscal_quarter": ("quarter",),
        "account_name": ("customer_name", "company_name"),
        "industry": ("vertical", "sector"),
        "sales_rep_name": ("rep_name", "owner_name"),
        "project_name": ("workspace_name", "engagement_name"),
        "project_status": ("delivery_status",),
        "has_linked_project": ("has_project",),
        "project_lead_name": ("lead_consultant", "top_contributor"),
        "deal_delivery_status": ("status", "overall_status"),
        "project_health_status": ("health_status", "risk_status"),
        "record_type_name": ("record type", "opportunity record type", "booking type"),
        "record_type_object": ("salesforce object type", "sobject type"),
        "linked_booking_opportunity_id": ("parent booking", "linked booking", "booking opportunity link"),
        "deal_close_date": ("close_date", "closed_date"),
        "deal_created_date": ("created_date",),
        "project_start_date": ("kickoff_date",),
        "project_due_date": ("end_date", "target_date"),
        "deal_amount": ("amount", "deal_value", "revenue"),
        "avg_discount_pct": ("discount",),
        "project_pct_complete": ("completion_pct", "progress"),
        "project_budget": ("budget",),
        "project_spend": ("spend", "budget_used"),
        "project_total_hours": ("total_hours",),
        "project_billable_hours": ("billable_hours",),
        "project_revenue": ("delivery_revenue",),
        "project_cost": ("delivery_cost", "labor_cost"),
        "project_gross_margin": ("gross_margin",),
        "project_billability_pct": ("billability",),
        "project_team_size": ("team_size", "contributors"),
        "project_total_tasks": ("task_count",),
        "revenue_realization_pct": ("realization_rate",),
        "margin_pct": ("profitability", "project_margin"),
        "days_close_to_kickoff": ("time_to_kickoff",),
        "planned_project_duration_days": ("project_duration",),
    },
    "customer": {
        "account_name": ("customer_name", "company_name"),
        "industry": ("vertical", "sector"),
        "billing_city": ("city",),
        "billing_state": ("state",),
        "billing_country": ("country",),
        "number_of_employees": ("headcount",),
    },
    "user": {
        "full_name": ("name", "employee_name"),
        "sf_title": ("title",),
        "department": ("team",),
    },
    "product": {
        "product_name": ("name",),
        "product_code": ("sku",),
        "product_family": ("family", "category"),
    },
    "project": {
        "workspace_id": ("project_id",),
        "project_name": ("name", "workspace_name"),
        "project_status": ("status",),
        "top_contributor_name": ("project_lead",),
        "percentage_complete": ("progress",),
    },
}

# Date and timestamp fields of the fact usable as a time dimension.
TIME_FIELDS = (
    "deal_close_date", "deal_created_date", "deal_last_activity_date", "project_start_date",
    "project_due_date", "project_first_time_entry", "project_last_time_entry",
)

# Date fields of the dimensions usable as a time dimension, by table.
DIMENSION_DATES = {
    "customer": ("created_date", "last_activity_date"),
    "project": ("start_date", "due_date", "first_time_entry_date", "last_time_entry_date"),
}

METRIC_NAMES = (
    "total_deal_value", "total_project_revenue", "total_project_cost", "total_gross_margin",
    "avg_margin_pct", "deal_count", "won_deal_count", "win_rate_pct", "avg_deal_size",
    "total_hours_delivered", "avg_team_size", "avg_days_to_kickoff",
)
METRIC_SYNONYMS = {"total_deal_value": ("total_revenue", "bookings"), "deal_count": ("opportunity_count",)}


def _won() -> Column:
    return F.col("is_won")


def named_filters() -> dict[str, Column]:
    """The eight named filters as predicates over fact rows (NULL excludes)."""
    return {
        "won_deals": _won() == F.lit(True),
        "open_deals": F.col("is_closed") == F.lit(False),
        "lost_deals": (F.col("is_closed") == F.lit(True)) & (_won() == F.lit(False)),
        "has_project": F.col("has_linked_project") == F.lit(True),
        "at_risk_projects": is_at_risk(F.col("project_health_status")),
        "profitable_projects": F.col("margin_pct") > 0,
        "new_business": F.col("opportunity_type") == "New Business",
        "renewals": F.col("opportunity_type") == "Renewal",
    }


FILTER_NAMES = tuple(
    ["won_deals", "open_deals", "lost_deals", "has_project", "at_risk_projects",
     "profitable_projects", "new_business", "renewals"]
)


# Metrics and filters that use no time or task measure of a project.
SALES_METRICS = {"total_deal_value", "deal_count", "won_deal_count", "win_rate_pct", "avg_deal_size", "avg_days_to_kickoff"}
SALES_FILTERS = {"won_deals", "open_deals", "lost_deals", "has_project", "new_business", "renewals"}


def metric_columns(where: Column | None = None) -> dict[str, Column]:
    """The twelve named metrics as aggregate Columns over fact rows, each
    restricted to rows where ``where`` holds (all rows when None). Nothing is
    rounded; sums ignore NULLs and are NULL over no rows."""

    def only(x: Column) -> Column:
        return x if where is None else F.when(where, x)

    rev, cost = F.sum(only(F.col("project_revenue"))), F.sum(only(F.col("project_cost")))
    won_flag = F.when(_won(), F.lit(1)).otherwise(F.lit(0))
    closed_score = F.when(F.col("is_closed"), F.when(_won(), F.lit(100.0)).otherwise(F.lit(0.0)))
    rows = F.count(F.lit(1)) if where is None else N.count_where(where)
    return {
        "total_deal_value": F.sum(only(F.col("deal_amount"))).cast("double"),
        "total_project_revenue": rev.cast("double"),
        "total_project_cost": cost.cast("double"),
        "total_gross_margin": (rev - cost).cast("double"),
        "avg_margin_pct": N.unrounded_mean(only(F.col("margin_pct"))),
        "deal_count": rows.cast("bigint"),
        "won_deal_count": F.sum(only(won_flag)).cast("bigint"),
        "win_rate_pct": F.avg(only(closed_score)).cast("double"),
        "avg_deal_size": N.unrounded_mean(only(F.col("deal_amount"))),
        "total_hours_delivered": F.sum(only(F.col("project_total_hours"))).cast("double"),
        "avg_team_size": F.avg(only(F.col("project_team_size"))).cast("double"),
        "avg_days_to_kickoff": F.avg(only(F.col("days_close_to_kickoff"))).cast("double"),
    }


@dataclass(frozen=True)
class Field:
    table: str
    column: str


class AmbiguousName(ValueError):
    pass


class SemanticModel:
    """Semantic queries over one :class:`Star`."""

    def __init__(self, star: Star):
        self.star = star

    # -- name resolution ---------------------------------------------------
    def table_df(self, table: str) -> DataFrame:
        return self.star.mart(TABLES[table][0])

    def resolve_table(self, name: str) -> str:
        n = name.strip().lower()
        for t, (mart, _, syns) in TABLES.items():
            if n in (t, mart) or n in syns:
                return t
        raise KeyError(f"unknown table {name!r}")

    def resolve_field(self, name: str) -> Field:
        """Qualified name (``table.field``) first, then an exact column name,
        then a synonym; the fact wins over dimensions at each step."""
        n = name.strip().lower()
        if "." in n:
            t, f = n.split(".", 1)
            table = self.resolve_table(t)
            cols = self.table_df(table).columns
            if f in cols:
                return Field(table, f)
            for col, syns in FIELD_SYNONYMS.get(table, {}).items():
                if f in syns:
                    return Field(table, col)
            raise KeyError(f"unknown field {name!r}")
        order = [FACT] + [t for t in TABLES if t != FACT]
        exact = [t for t in order if n in self.table_df(t).columns]
        if exact:
            return Field(exact[0], n)
        by_syn = [(t, col) for t in order for col, syns in FIELD_SYNONYMS.get(t, {}).items() if n in syns]
        if not by_syn:
            raise KeyError(f"unknown field {name!r}")
        in_fact = [x for x in by_syn if x[0] == FACT]
        if len(in_fact) == 1:
            return Field(*in_fact[0])
        if len(by_syn) == 1:
            return Field(*by_syn[0])
        raise AmbiguousName(f"{name!r} may mean {by_syn}; qualify it with a table name")

    def resolve_metric(self, name: str) -> str:
        n = name.strip().lower()
        if n in METRIC_NAMES:
            return n
        hits = [m for m, syns in METRIC_SYNONYMS.items() if n in syns]
        if len(hits) == 1:
            return hits[0]
        raise KeyError(f"unknown metric {name!r}")

    def resolve_filter(self, name: str) -> str:
        n = name.strip().lower()
        if n in FILTER_NAMES:
            return n
        raise KeyError(f"unknown filter {name!r}")

    # -- composition -------------------------------------------------------
    def widened(self, fields: list[Field], measured: bool = False) -> tuple[DataFrame, dict[Field, Column]]:
        """The fact left-joined to exactly the dimensions ``fields`` touch,
        with a column expression for each field. The fact's time and task measures
        are computed only if a field needs them or ``measured`` is set."""
        measured = measured or any(f.table == FACT and f.column in MEASURE_COLUMNS for f in fields)
        fact = (self.star if measured else self.star.without_measures).fact_deal_delivery.alias(FACT)
        df = fact
        exprs: dict[Field, Column] = {}
        joined: set[str] = set()
        for fld in fields:
            if fld.table != FACT and fld.table not in joined:
                fact_key, table, dim_key = RELATIONSHIPS[_REL_OF_TABLE[fld.table]]
                dim = self.table_df(table).alias(table)
                df = df.join(dim, F.col(f"{FACT}.{fact_key}") == F.col(f"{table}.{dim_key}"), "left")
                joined.add(fld.table)
            exprs[fld] = F.col(f"{fld.table}.{fld.column}")
        return df, exprs

    def rows(self, fields: list[str], limit: int = 10) -> DataFrame:
        """Unaggregated rows of the named fields, at most ``limit`` of them."""
        resolved = [self.resolve_field(f) for f in fields]
        df, exprs = self.widened(resolved)
        return df.select(*[exprs[r].alias(r.column) for r in resolved]).limit(limit)

    def query(self, dimensions: list[str], metrics: list[str],
              filters: list[str] | None = None, limit: int | None = None) -> DataFrame:
        """One row per tuple of ``dimensions`` (one total row with none), with
        the named metrics over the fact rows that pass every named filter."""
        dims = [self.resolve_field(d) for d in dimensions]
        measured = (not SALES_METRICS.issuperset(map(self.resolve_metric, metrics))
                    or not SALES_FILTERS.issuperset(map(self.resolve_filter, filters or [])))
        df, exprs = self.widened(dims, measured)
        preds = named_filters()
        for f in filters or []:
            df = df.where(preds[self.resolve_filter(f)])
        mcols = metric_columns()
        aggs = [mcols[self.resolve_metric(m)].alias(self.resolve_metric(m)) for m in metrics]
        keys = [exprs[d].alias(d.column) for d in dims]
        out = df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)
        if limit is not None:
            out = out.orderBy(*[F.col(d.column).asc_nulls_last() for d in dims]).limit(limit)
        return out

    def star_join(self, fields: dict[str, str]) -> DataFrame:
        """Fact keys plus the named dimension fields (output name -> field)."""
        resolved = {out: self.resolve_field(f) for out, f in fields.items()}
        df, exprs = self.widened(list(resolved.values()))
        return df.select(
            F.col(f"{FACT}.opportunity_id").alias("opportunity_id"),
            F.col(f"{FACT}.workspace_id").alias("workspace_id"),
            *[exprs[r].alias(out) for out, r in resolved.items()],
        )

    # -- metric reports ------------------------------------------------------
    def metric_totals(self) -> DataFrame:
        cols = metric_columns()
        return self.star.fact_deal_delivery.agg(*[cols[m].alias(m) for m in METRIC_NAMES])

    def metrics_by_time(self, time_field: str = "deal_close_date") -> DataFrame:
        field = self.resolve_field(time_field)
        if field.table != FACT or field.column not in TIME_FIELDS:
            raise ValueError(f"{time_field!r} is not a date or timestamp field of the fact")
        cols = metric_columns()
        fact = self.star.fact_deal_delivery
        return fact.groupBy(F.to_date(F.col(field.column)).alias("period")).agg(
            *[cols[m].alias(m) for m in METRIC_NAMES]
        )

    def metrics_by_dimension_date(self, time_field: str = "customer.created_date") -> DataFrame:
        """The metrics per day of a date that a dimension holds; fact rows without one
        share the period NULL."""
        field = self.resolve_field(time_field)
        if field.column not in DIMENSION_DATES.get(field.table, ()):
            raise ValueError(f"{time_field!r} is not a date field of a dimension")
        if field.table == "customer":
            dimension = self.star.stg_account  # the dates need no deal counts
        else:
            timed = field.column.endswith("time_entry_date")
            dimension = (self.star if timed else self.star.without_measures).dim_project
        key = TABLES[field.table][1]
        dates = dimension.select(F.col(key).alias("_key"), F.to_date(field.column).alias("period"))
        cols = metric_columns()
        fact = self.star.fact_deal_delivery
        return fact.join(dates, fact[key] == dates["_key"], "left").groupBy("period").agg(*[cols[m].alias(m) for m in METRIC_NAMES])

    def metrics_by_filter(self) -> DataFrame:
        """All eight filters in one pass over the fact: each metric is
        aggregated conditionally per filter, then the single wide row is
        unpivoted to one row per filter."""
        preds = named_filters()
        fact = self.star.fact_deal_delivery
        aggs = []
        for i, name in enumerate(FILTER_NAMES):
            cols = metric_columns(preds[name])
            aggs += [cols[m].alias(f"f{i}_{m}") for m in METRIC_NAMES]
        wide = fact.agg(*aggs)
        stack_args = ", ".join(
            f"'{name}', " + ", ".join(f"f{i}_{m}" for m in METRIC_NAMES)
            for i, name in enumerate(FILTER_NAMES)
        )
        return wide.selectExpr(
            f"stack({len(FILTER_NAMES)}, {stack_args}) as (filter_name, {', '.join(METRIC_NAMES)})"
        )

    def relationship_integrity(self) -> DataFrame:
        """Matched, unmatched and NULL keys per declared relationship, and
        dimension keys that occur more than once.

        The fact is computed once: its four foreign keys are stacked into
        (relationship, key) rows and counted per key, map-side first, so a hot
        key (one customer on a third of all deals) is pre-counted per task.
        The dimension keys are counted the same way, and one full join of the
        two key sets on (relationship, key) yields every count in a single
        aggregation. Keys compare as strings (the project key is a number)."""
        self = SemanticModel(self.star.without_measures)  # keys only
        rels = list(RELATIONSHIPS.items())
        pairs = ", ".join(f"'{rel}', CAST({fact_key} AS STRING)" for rel, (fact_key, _, _) in rels)
        f = (
            self.star.fact_deal_delivery.selectExpr(f"stack({len(rels)}, {pairs}) AS (_rel, _fk)")
            .groupBy("_rel", "_fk").agg(F.count(F.lit(1)).alias("_m"))
        )
        dim_keys = [
            self.table_df(table).where(F.col(dim_key).isNotNull())
            .select(F.lit(rel).alias("_drel"), F.col(dim_key).cast("string").alias("_k"))
            for rel, (_, table, dim_key) in rels
        ]
        keys = dim_keys[0]
        for d in dim_keys[1:]:
            keys = keys.unionByName(d)
        keys = keys.groupBy("_drel", "_k").agg(F.count(F.lit(1)).alias("_n"))
        j = f.join(keys, (f["_rel"] == keys["_drel"]) & (f["_fk"] == keys["_k"]), "full")
        m = F.coalesce(F.col("_m"), F.lit(0))
        has_fact_key = F.col("_rel").isNotNull() & F.col("_fk").isNotNull()
        counts = j.groupBy(F.coalesce("_rel", "_drel").alias("relationship")).agg(
            F.sum(m).alias("fact_rows"),
            F.sum(F.when(F.col("_rel").isNotNull() & F.col("_fk").isNull(), m).otherwise(0)).alias("null_keys"),
            F.sum(F.when(has_fact_key & F.col("_k").isNotNull(), m).otherwise(0)).alias("matched_rows"),
            F.sum(F.when(has_fact_key & F.col("_k").isNull(), m).otherwise(0)).alias("unmatched_rows"),
            N.count_where(F.col("_n") > 1).alias("duplicate_dim_keys"),
        )
        # Every relationship gets a row, even with no fact rows and no keys.
        names = self.star.spark.createDataFrame([(rel,) for rel, _ in rels], "relationship string")
        out = names.join(counts, "relationship", "left")
        return out.select(
            "relationship",
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in
              ("fact_rows", "null_keys", "matched_rows", "unmatched_rows", "duplicate_dim_keys")],
        )
