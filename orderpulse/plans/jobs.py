"""Runnable jobs: each takes a Spark session and an input folder.

Every job reads the tables it needs from ``folder`` (Parquet files named
after the tables) and returns a DataFrame.  Jobs whose purpose includes
storing a table write it under the storage root first (see
:mod:`orderpulse.sources.tables`) and return what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderpulse.operators import (
    analytics,
    assignments,
    bundling,
    comparisons,
    forecasts,
    graph,
    orders,
    partner_effects,
    quality,
    requestors,
    settling,
    sharing,
    time_travel,
)
from orderpulse.plans import refresh, reports
from orderpulse.sources.tables import (
    namespace_root,
    read_event_lines,
    read_order_events,
    read_stored_delivery_stats,
    replace_table,
)


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return read_order_events(spark, folder)


def _facts(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.order_outcomes(_events(spark, folder))


def _pairs(spark: SparkSession, folder: str) -> DataFrame:
    return requestors.requestor_orders(_events(spark, folder))


# The two stored reports ---------------------------------------------------

def delivery_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the delivery report, store it as the current version, return it."""
    report = reports.delivery_statistics(_events(spark, folder))
    return replace_table(spark, report, "delivery_statistics", namespace_root(spark, folder))


def requestor_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the per-customer report, store it as the current version, return it."""
    report = reports.requestor_statistics(_events(spark, folder))
    return replace_table(spark, report, "requestor_statistics", namespace_root(spark, folder))


# Loading and refreshing ---------------------------------------------------

def eventlog_load(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the feed lines, quarantine invalid ones and load the valid ones into the event log."""
    return refresh.load_feed(spark, read_event_lines(spark, folder), namespace_root(spark, folder))


def eventlog_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return the quarantine list of invalid feed lines."""
    return refresh.quarantine_feed(spark, read_event_lines(spark, folder), namespace_root(spark, folder))


def nightly_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Load the feed into the log, then rebuild and store both reports."""
    return refresh.nightly_refresh(
        spark, _events(spark, folder), read_event_lines(spark, folder), namespace_root(spark, folder)
    )


def eventlog_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the feed into the event log and return the events it did not hold before."""
    return refresh.merge_feed(spark, _events(spark, folder), read_event_lines(spark, folder), namespace_root(spark, folder))


def delivery_statistics_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert a fresh delivery report into the stored one."""
    return refresh.upsert_delivery_statistics(
        spark, _events(spark, folder), read_stored_delivery_stats(spark, folder), namespace_root(spark, folder)
    )


def delivery_statistics_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Groups added, removed or changed between the stored and a fresh delivery report."""
    return refresh.report_diff(reports.delivery_statistics(_events(spark, folder)), read_stored_delivery_stats(spark, folder))


def eventlog_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the log to one row per distinct event and store it clustered."""
    return refresh.store_compacted_log(spark, _events(spark, folder), namespace_root(spark, folder))


def report_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Store a new delivery report version and return the previous refresh."""
    return refresh.refresh_report_version(
        spark, _events(spark, folder), read_stored_delivery_stats(spark, folder), namespace_root(spark, folder)
    )


def report_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated or null keys of the stored delivery report."""
    return quality.key_violations(read_stored_delivery_stats(spark, folder), quality.REPORT_KEY)


# Per-order building blocks ------------------------------------------------

def order_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Order time, month, year, PIN and final partner of each placed order."""
    return orders.order_keys(_events(spark, folder))


def order_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per-order stage durations in whole minutes."""
    return orders.order_metrics(_events(spark, folder))


def order_final_partner(spark: SparkSession, folder: str) -> DataFrame:
    """The partner credited with each order."""
    return orders.order_final_partner(_events(spark, folder))


def order_first_pending(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's placement time."""
    return orders.order_first_pending(_events(spark, folder))


def order_pin(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's postal code."""
    return orders.order_pin(_events(spark, folder))


def order_milestones(spark: SparkSession, folder: str) -> DataFrame:
    """Milestone timestamps of each placed order."""
    return orders.order_milestones(_events(spark, folder))


def attributed_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events of placed orders relabelled with their order's keys."""
    return orders.attributed_events(_events(spark, folder))


def group_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Order and status event counts per report group."""
    return reports.group_status_counts(_events(spark, folder))


def group_stage_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Average stage minutes per report group."""
    return reports.group_stage_averages(_events(spark, folder))


# Per-customer building blocks ---------------------------------------------

def requestor_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Times, flags, PIN and final partner per (requestor, order)."""
    return _pairs(spark, folder)


def requestor_outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Orders placed, delivered, cancelled and failed per customer."""
    return requestors.requestor_outcome_counts(_pairs(spark, folder))


def requestor_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Cancellation and failure percentages per customer."""
    return requestors.requestor_rates(_pairs(spark, folder))


def requestor_delivery_time(spark: SparkSession, folder: str) -> DataFrame:
    """Average minutes to delivery per customer."""
    return requestors.requestor_delivery_time(_pairs(spark, folder))


def requestor_preferences(spark: SparkSession, folder: str) -> DataFrame:
    """Most-used PIN and most frequent final partner per customer."""
    return requestors.requestor_preferences(_pairs(spark, folder))


def requestor_pin_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's PINs ranked by orders."""
    return requestors.rank_by_frequency(_pairs(spark, folder), "pin_code")


def requestor_partner_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's final partners ranked by orders."""
    return requestors.rank_by_frequency(_pairs(spark, folder), "partner_id")


# Time travel ---------------------------------------------------------------

def order_status_as_of(spark: SparkSession, folder: str, as_of: str = time_travel.DEFAULT_AS_OF) -> DataFrame:
    """Each order's latest status at a chosen moment."""
    return time_travel.order_status_as_of(_events(spark, folder), as_of)


def delivery_statistics_as_of(spark: SparkSession, folder: str, as_of: str = time_travel.DEFAULT_AS_OF) -> DataFrame:
    """The delivery report as computed from the events up to a chosen moment."""
    return reports.delivery_statistics(time_travel.events_as_of(_events(spark, folder), as_of))


def requestor_statistics_as_of(spark: SparkSession, folder: str, as_of: str = time_travel.DEFAULT_AS_OF) -> DataFrame:
    """The per-customer report as computed from the events up to a chosen moment."""
    return reports.requestor_statistics(time_travel.events_as_of(_events(spark, folder), as_of))


def open_orders_as_of(spark: SparkSession, folder: str, as_of: str = time_travel.DEFAULT_AS_OF) -> DataFrame:
    """Orders placed but not finished at a chosen moment."""
    return time_travel.open_orders_as_of(_events(spark, folder), as_of)


# Analytics -----------------------------------------------------------------

def pin_monthly_delivery_time(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery minutes per PIN and month."""
    return analytics.pin_monthly_delivery_time(_facts(spark, folder))


def partner_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per final partner: orders, outcomes and average stage minutes."""
    return analytics.partner_performance(_facts(spark, folder))


def monthly_kpi_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Platform KPIs per month of order."""
    return analytics.monthly_kpi_trend(_facts(spark, folder))


def partner_daily_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Acceptances per partner and day."""
    return analytics.partner_daily_workload(_events(spark, folder))


def partner_idle_time(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes partners wait between finishing one order and accepting the next, per day."""
    return analytics.partner_idle_time(_events(spark, folder))


def hourly_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Order demand per PIN and hour of day."""
    return analytics.hourly_demand(orders.order_keys(_events(spark, folder)))


def requestor_monthly_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Customer retention by first-order month."""
    return analytics.requestor_monthly_cohorts(_pairs(spark, folder))


def requestor_order_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """How often each customer orders."""
    return analytics.requestor_order_gaps(_pairs(spark, folder))


def sla_breached_orders(spark: SparkSession, folder: str, max_minutes: int = 45) -> DataFrame:
    """Orders whose delivery took longer than ``max_minutes``."""
    return analytics.sla_breached_orders(_facts(spark, folder), max_minutes)


def top_partners_per_pin(spark: SparkSession, folder: str) -> DataFrame:
    """Top three partners per PIN by delivered orders."""
    return analytics.top_partners_per_pin(_facts(spark, folder))


def top_requestors(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred customers with the most orders."""
    return analytics.top_requestors(_events(spark, folder))


def delivery_time_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median and 90th percentile of delivery minutes per PIN."""
    return analytics.delivery_time_percentiles(_facts(spark, folder))


def delivery_time_percentiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of delivery minutes per PIN."""
    return analytics.delivery_time_percentiles_approx(_facts(spark, folder))


def distinct_requestors_per_pin_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct customers per event PIN."""
    return analytics.distinct_requestors_per_pin_approx(_events(spark, folder))


def delivery_statistics_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery totals per month and PIN with subtotals and a grand total."""
    return analytics.delivery_statistics_rollup(_facts(spark, folder))


def requestor_linked_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Customer accounts linked through shared orders."""
    return graph.requestor_linked_accounts(_events(spark, folder))


def partner_reassignment_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Handoffs between partners of reassigned orders."""
    return analytics.partner_reassignment_flows(_events(spark, folder))


def order_event_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's time-ordered event history."""
    return analytics.order_event_history(_events(spark, folder))


def order_path_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per distinct status sequence."""
    return analytics.order_path_variants(_events(spark, folder))


def stage_duration_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of stage minutes in five-minute buckets."""
    return analytics.stage_duration_histogram(_facts(spark, folder))


def pin_partner_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Partner coverage and concentration per PIN and month."""
    return analytics.pin_partner_coverage(orders.order_keys(_events(spark, folder)))


def delivery_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Milestone funnel per PIN."""
    return analytics.delivery_funnel(_facts(spark, folder))


def pin_failure_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Share of placed orders per PIN and month that failed or were returned."""
    return analytics.pin_failure_hotspots(_facts(spark, folder))


def partner_stage_time_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly average accept and pickup minutes per final partner."""
    return analytics.partner_stage_time_trend(_facts(spark, folder))


def requestor_churn_risk(spark: SparkSession, folder: str, as_of: str = time_travel.DEFAULT_AS_OF) -> DataFrame:
    """Customers overdue for their next order at a chosen moment."""
    events = time_travel.events_as_of(_events(spark, folder), as_of)
    return analytics.requestor_churn_risk(requestors.requestor_orders(events), as_of)


def status_transition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of consecutive status pairs within orders."""
    return analytics.status_transition_counts(_events(spark, folder))


def assignment_rounds(spark: SparkSession, folder: str) -> DataFrame:
    """Each assignment request with the acceptance that answered it."""
    return assignments.assignment_rounds(_events(spark, folder))


def partner_response_times(spark: SparkSession, folder: str) -> DataFrame:
    """How fast partners answer requests, and how often they give orders back, per month."""
    return assignments.partner_response_times(_events(spark, folder))


def partner_concurrent_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The most orders each partner held at once, per hour."""
    return assignments.partner_concurrent_orders(_events(spark, folder))


def monthly_figures_settling(spark: SparkSession, folder: str, days: int = 14) -> DataFrame:
    """Each month's figures as known on the days after its end."""
    return settling.monthly_figures_settling(_events(spark, folder), days)


def delivery_time_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """What each PIN added to the monthly change of the average delivery time."""
    return comparisons.delivery_time_change_drivers(_events(spark, folder))


def pin_slowest_period(spark: SparkSession, folder: str, allowance: int = 10) -> DataFrame:
    """The stretch of orders in which each PIN's deliveries were slowest."""
    return comparisons.pin_slowest_period(_events(spark, folder), allowance)


def partner_fair_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Partners' average delivery minutes, as if all of them served the same areas."""
    return partner_effects.partner_fair_comparison(_events(spark, folder))


def trip_bundling_savings(spark: SparkSession, folder: str, max_wait: int = 15, max_orders: int = 3) -> DataFrame:
    """Trips and waiting time per PIN if partners carried its orders together."""
    return bundling.trip_bundling_savings(_events(spark, folder), max_wait, max_orders)


def shareable_eventlog(spark: SparkSession, folder: str, k: int = 5, secret: str | None = None) -> DataFrame:
    """Store and return the event log in a form that can be shared without exposing customers."""
    return replace_table(spark, sharing.shareable_events(_events(spark, folder), k, secret), "shareable_eventlog", namespace_root(spark, folder))


# Forecasts -----------------------------------------------------------------

def delivery_time_forecast(spark: SparkSession, folder: str, cutoff: str = forecasts.DEFAULT_CUTOFF) -> DataFrame:
    """Expected delivery minutes of orders placed from a moment on."""
    return forecasts.delivery_time_forecast(_events(spark, folder), cutoff)


def pin_demand_forecast(spark: SparkSession, folder: str, start: str = forecasts.DEFAULT_CUTOFF[:10], days: int = 7) -> DataFrame:
    """Expected orders per PIN and day of the next week."""
    return forecasts.pin_demand_forecast(_events(spark, folder), start, days)


# Data quality --------------------------------------------------------------

def orders_without_pending(spark: SparkSession, folder: str) -> DataFrame:
    """Orders the delivery report cannot place."""
    return quality.orders_without_pending(_events(spark, folder))


def orders_with_several_pins(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose events carry more than one PIN."""
    return quality.orders_with_several_pins(_events(spark, folder))


def orders_with_several_requestors(spark: SparkSession, folder: str) -> DataFrame:
    """Orders logged under more than one customer."""
    return quality.orders_with_several_requestors(_events(spark, folder))


def duplicate_events(spark: SparkSession, folder: str) -> DataFrame:
    """Status events logged more than once."""
    return quality.duplicate_events(_events(spark, folder))


def unknown_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Status values outside the vocabulary."""
    return quality.unknown_status_counts(_events(spark, folder))


def events_before_order_time(spark: SparkSession, folder: str) -> DataFrame:
    """Events stamped before their order's placement."""
    return quality.events_before_order_time(_events(spark, folder))


def order_reopen_events(spark: SparkSession, folder: str) -> DataFrame:
    """Orders opened again (pending or accepted) after being delivered or cancelled."""
    return quality.order_reopen_events(_events(spark, folder))


def reassigned_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders handled by more than one partner."""
    return quality.reassigned_orders(_events(spark, folder))


def late_arriving_events(spark: SparkSession, folder: str) -> DataFrame:
    """Late rows per load day."""
    return quality.late_arriving_events(_events(spark, folder))
