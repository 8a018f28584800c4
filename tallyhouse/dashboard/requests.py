"""Serve a batch of dashboard requests in one pass over the sales history, each as of its own request time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.dashboard.figures import (
    to_dashboard_dataset,
    compute_kpis_and_trend,
    compute_kpis,
)
from tallyhouse.dashboard.star import StoredStar, passes_holiday_filter
from tallyhouse.functions.rows import explode_structs, make_struct
from tallyhouse.operators.joins import join_calendar, lookup
from tallyhouse.plans.versions import as_amount_versions
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.schemas import SALES_KEY

_SPACE = r"[ \t\n\r]*+"
_INTEGER = rf"-?(?:0|[1-9]\d*+){_SPACE}"
_JSON_INTEGER_ARRAY = (
    rf"\A{_SPACE}\[{_SPACE}(?:{_INTEGER}(?:,{_SPACE}{_INTEGER})*+)?\]{_SPACE}\z"
)

# Each request is joined to the facts on its most selective filter.
BY_STORE, BY_DEPARTMENT, BY_YEAR = range(3)


def parse_id_filter(json_text: Column) -> Column:
    """Parse a JSON array of integers into an array of distinct IDs.

    Return null (match all) for null input or an empty array, and an empty array (match none) for invalid input.
    """
    id_strings = F.from_json(json_text, "array<string>")
    ids = F.array_distinct(
        F.array_compact(F.transform(id_strings, lambda text: text.try_cast("bigint")))
    )
    return F.when(
        ~json_text.rlike(_JSON_INTEGER_ARRAY), F.array().cast("array<bigint>")
    ).when(F.size(id_strings) > 0, ids)


def build_request_rows(
    requests: DataFrame, versions: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Build the dataset for every request: one row per ``request_id`` and matching fact version.

    Filter values are treated as data, never as SQL. Requests are equi-joined on their stores, falling back to their
    departments and then to the years in their date range, so each fact is only joined to requests likely to match.
    """
    parsed_requests = requests.withColumns(
        {
            "stores": parse_id_filter(F.col("store_ids_json")),
            "depts": parse_id_filter(F.col("dept_ids_json")),
        }
    ).where(F.col("date_start") <= F.col("date_end"))
    has_store_filter = F.col("stores").isNotNull()
    has_dept_filter = F.col("depts").isNotNull()
    years = F.sequence(F.year("date_start"), F.year("date_end"))
    route = (
        F.when(has_store_filter, BY_STORE)
        .when(has_dept_filter, BY_DEPARTMENT)
        .otherwise(BY_YEAR)
    )
    join_values = F.coalesce("stores", "depts", years)
    keyed_requests = parsed_requests.select(
        route.alias("route"),
        F.explode(join_values).alias("route_value"),
        (has_store_filter & has_dept_filter).alias("check_dept"),
        *("request_id", "requested_at", "date_start", "date_end", "holiday_filter"),
    )
    selected_depts = parsed_requests.where(has_store_filter).selectExpr(
        "request_id", "explode(depts) AS dept_id", "true AS chosen"
    )

    # Spark's size estimates don't account for exploded arrays, so count the elements explicitly.
    size_aggregates = (
        F.sum(F.coalesce(F.array_size(values), F.lit(0)))
        for values in (join_values, F.col("depts"))
    )
    active_routes, first_day, last_day, keyed_request_count, dept_count = (
        parsed_requests.agg(
            F.collect_set(route),
            F.unix_date(F.min("date_start")),
            F.unix_date(F.max("date_end")),
            *size_aggregates,
        ).first()
    )
    join_key_by_route = {
        BY_STORE: F.col("store_id"),
        BY_DEPARTMENT: F.col("dept_id"),
        BY_YEAR: F.year("dt").cast("bigint"),
    }
    in_date_bounds = F.col("dt").between(
        *(F.date_from_unix_date(F.lit(day)) for day in (first_day, last_day))
    )
    facts = join_calendar(versions.where(in_date_bounds), holidays).select(
        "*",
        explode_structs(
            make_struct(route=route_id, route_value=join_key_by_route[route_id])
            for route_id in active_routes or [BY_YEAR]
        ),
    )
    requested_at = F.col("requested_at")
    candidates = lookup(
        facts,
        keyed_requests,
        ["route", "route_value"],
        how="inner",
        row_count=keyed_request_count,
    ).where(
        F.col("dt").between(F.col("date_start"), F.col("date_end"))
        & (F.col("valid_from") <= requested_at)
        & (F.col("valid_to").isNull() | (requested_at < F.col("valid_to")))
        & passes_holiday_filter(F.col("holiday_filter"))
    )
    with_dept_match = lookup(
        candidates, selected_depts, ["request_id", "dept_id"], row_count=dept_count
    )
    matched = with_dept_match.where(~F.col("check_dept") | F.col("chosen"))
    return to_dashboard_dataset(
        matched.select("request_id", *SALES_KEY, "weekly_sales")
    )


def read_request_rows(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Run :func:`build_request_rows` on the stored tables only, reading the archive back to the earliest request."""
    bounds = requests.agg(
        F.min("requested_at"), F.min("date_start"), F.max("date_end")
    ).first()
    view = (
        warehouse.fact.view_since(*bounds)
        if all(bounds)
        else warehouse.fact.view_since(None)
    )
    versions = view.withColumnsRenamed(
        {"vrsn_start_date": "valid_from", "vrsn_end_date": "valid_to"}
    )
    return build_request_rows(
        requests, as_amount_versions(versions), StoredStar(warehouse).holidays()
    )


def serve_requests(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Compute the KPIs and sales trend for every request in a single filtered scan. No tables are modified."""
    return compute_kpis_and_trend(
        read_request_rows(warehouse, requests), ["request_id"], requests
    )


def compute_request_kpis(requests: DataFrame, request_rows: DataFrame) -> DataFrame:
    """Compute KPIs per request from :func:`build_request_rows` output; counts and totals are 0 if no rows match."""
    kpis = requests.select("request_id").join(
        compute_kpis(request_rows, ["request_id"]), "request_id", "left"
    )
    return kpis.fillna(0, ["row_count", "total_sales", "store_count", "dept_count"])
