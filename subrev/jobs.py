"""Runnable reports: each takes a Spark session and a folder of raw Parquet tables.

These are the entry points a scheduler calls. Every job opens the five raw
tables under ``folder`` (``<folder>/<table>.parquet``), builds the models it
needs and returns the report as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from subrev.operators.dealing import deal
from subrev.plans import (bridge_reports, cash_forecast, churn_paths, customer_reports, event_reports, forecast,
                          forecast_ranges, lifecycle, month_close, month_end, orphan_repair, payment_reports, quality,
                          renewals, service_spells, signup_seasonality as seasonality, staging, warehouse)
from subrev.sources import csv
from subrev.sources.publish import publish, read_current
from subrev.sources.tables import RAW_TABLES
from subrev.plans.models import Models
from subrev.session import work_dir


def _models(spark: SparkSession, folder: str) -> Models:
    return Models.parquet(spark, folder)


# ---------------------------------------------------------------- staging
def stg_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).stg_customers


def stg_plans(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).stg_plans


def stg_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).stg_subscriptions


def stg_subscription_events(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).stg_subscription_events


def stg_payments(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).stg_payments


# ---------------------------------------------------------------- intermediate
def int_subscription_periods(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).int_subscription_periods


def int_customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).int_customer_cohorts


def int_mrr_movements(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).int_mrr_movements


# ---------------------------------------------------------------- marts
def dim_plans(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).dim_plans


def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).dim_customers


def fct_mrr_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).fct_mrr_by_month


def fct_churn(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).fct_churn


def fct_payments(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).fct_payments


# ---------------------------------------------------------------- month-end reports
def mrr_point_in_time(spark: SparkSession, folder: str) -> DataFrame:
    return month_end.mrr_point_in_time(_models(spark, folder).int_subscription_periods)


def customer_monthly_mrr(spark: SparkSession, folder: str) -> DataFrame:
    return month_end.customer_monthly_mrr(_models(spark, folder).int_subscription_periods)


def mrr_by_tier_month(spark: SparkSession, folder: str) -> DataFrame:
    return month_end.mrr_by_tier_month(_models(spark, folder).int_subscription_periods)


def plan_mix_by_month(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return month_end.plan_mix_by_month(m.int_subscription_periods, m.stg_plans)


def arpu_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return month_end.arpu_by_month(_models(spark, folder).int_subscription_periods)


def logo_churn_rate(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return month_end.logo_churn_rate(m.int_subscription_periods, m.int_mrr_movements)


def mrr_by_country_month(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return month_end.mrr_by_country_month(month_end.customer_monthly_mrr(m.int_subscription_periods),
                                          m.stg_customers)


def mrr_by_channel_month(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return month_end.mrr_by_channel_month(month_end.customer_monthly_mrr(m.int_subscription_periods),
                                          m.stg_customers)


def annual_renewal_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return renewals.annual_renewal_outcomes(m.int_subscription_periods, m.stg_plans)


def failed_charge_retry_ladder(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return payment_reports.failed_charge_retry_ladder(m.stg_payments, m.raw.table("payment_retries"))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return month_end.cohort_retention(m.int_customer_cohorts,
                                      month_end.customer_monthly_mrr(m.int_subscription_periods))


def net_revenue_retention_12m(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return month_end.net_revenue_retention_12m(month_end.customer_monthly_mrr(m.int_subscription_periods))


def mrr_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return month_end.mrr_reconciliation(month_end.mrr_point_in_time(m.int_subscription_periods),
                                        m.fct_mrr_by_month)


# ---------------------------------------------------------------- bridge reports
def mrr_growth(spark: SparkSession, folder: str) -> DataFrame:
    return bridge_reports.mrr_growth(_models(spark, folder).fct_mrr_by_month)


def mrr_waterfall(spark: SparkSession, folder: str) -> DataFrame:
    return bridge_reports.mrr_waterfall(_models(spark, folder).fct_mrr_by_month)


def mrr_quarterly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return bridge_reports.mrr_period_rollup(_models(spark, folder).fct_mrr_by_month, "quarter")


def mrr_yearly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return bridge_reports.mrr_period_rollup(_models(spark, folder).fct_mrr_by_month, "year")


def mrr_retention(spark: SparkSession, folder: str) -> DataFrame:
    return bridge_reports.mrr_retention(_models(spark, folder).fct_mrr_by_month)


def quick_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return bridge_reports.quick_ratio(_models(spark, folder).fct_mrr_by_month)


def month_spine(spark: SparkSession, folder: str) -> DataFrame:
    return bridge_reports.month_spine(_models(spark, folder).raw.subscription_events)


def mrr_bridge_dense(spark: SparkSession, folder: str) -> DataFrame:
    return bridge_reports.mrr_bridge_dense(_models(spark, folder).fct_mrr_by_month)


# ---------------------------------------------------------------- customer reports
def churn_by_tier(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return customer_reports.churn_by_tier(m.int_mrr_movements, m.stg_plans)


def churn_events(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return customer_reports.churn_events(m.int_mrr_movements, m.stg_plans, m.int_customer_cohorts)


def ltv_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    return customer_reports.ltv_by_channel(_models(spark, folder).dim_customers)


def ltv_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    return customer_reports.ltv_by_segment(_models(spark, folder).dim_customers)


def cohort_ltv(spark: SparkSession, folder: str) -> DataFrame:
    return customer_reports.cohort_ltv(_models(spark, folder).dim_customers)


def payment_success_by_country(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return customer_reports.payment_success_by_country(m.fct_payments, m.dim_customers)


def top_customers_by_ltv(spark: SparkSession, folder: str) -> DataFrame:
    return customer_reports.top_customers_by_ltv(_models(spark, folder).dim_customers)


def revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return customer_reports.revenue_concentration(_models(spark, folder).dim_customers)


def signup_trend(spark: SparkSession, folder: str) -> DataFrame:
    return customer_reports.signup_trend(_models(spark, folder).stg_customers)


def signup_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    return seasonality.signup_seasonality(_models(spark, folder).stg_customers)


def customer_snapshot_as_of(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return customer_reports.customer_snapshot_as_of(m.stg_customers, m.stg_subscriptions,
                                                    m.int_subscription_periods, m.raw.payments)


# ---------------------------------------------------------------- payment reports
def payment_outcomes_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return payment_reports.payment_outcomes_by_month(_models(spark, folder).stg_payments)


def refund_rate_by_plan(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return payment_reports.refund_rate_by_plan(m.stg_payments, m.stg_subscriptions, m.stg_plans)


def duplicate_payment_audit(spark: SparkSession, folder: str) -> DataFrame:
    return payment_reports.duplicate_payment_audit(_models(spark, folder).raw.payments)


def currency_mix_audit(spark: SparkSession, folder: str) -> DataFrame:
    return payment_reports.currency_mix_audit(_models(spark, folder).raw.payments)


def dunning_recovery(spark: SparkSession, folder: str) -> DataFrame:
    return payment_reports.dunning_recovery(_models(spark, folder).stg_payments)


def payment_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return payment_reports.payment_volume_anomalies(_models(spark, folder).stg_payments)


def recognized_revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return payment_reports.recognized_revenue_by_month(m.stg_payments, m.stg_subscriptions, m.stg_plans)


def approx_paying_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return payment_reports.approx_paying_customers_by_month(m.stg_payments, m.stg_subscriptions)


def payment_amount_quantiles_by_plan(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return payment_reports.payment_amount_quantiles_by_plan(m.stg_payments, m.stg_subscriptions, m.raw.payments)


def heavy_subscriptions_approx(spark: SparkSession, folder: str) -> DataFrame:
    return payment_reports.heavy_subscriptions_approx(_models(spark, folder).raw.payments)


def stratified_payment_sample(spark: SparkSession, folder: str) -> DataFrame:
    return payment_reports.stratified_payment_sample(_models(spark, folder).stg_payments)


def involuntary_churn(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return payment_reports.involuntary_churn(m.int_mrr_movements, m.stg_payments)


# ---------------------------------------------------------------- event reports
def late_event_audit(spark: SparkSession, folder: str) -> DataFrame:
    return event_reports.late_event_audit(_models(spark, folder).raw.subscription_events)


def orphan_event_audit(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return event_reports.orphan_event_audit(m.stg_subscription_events, m.stg_subscriptions, m.stg_plans)


def reactivation_rate(spark: SparkSession, folder: str) -> DataFrame:
    return event_reports.reactivation_rate(_models(spark, folder).int_mrr_movements)


def tier_transition_matrix(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return event_reports.tier_transition_matrix(m.int_mrr_movements, m.stg_plans)


def churn_path_patterns(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return churn_paths.churn_path_patterns(staging.arrived_events(m.raw.subscription_events), m.stg_subscriptions, m.stg_plans)


# ---------------------------------------------------------------- lifecycle
def billing_schedule(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return lifecycle.billing_schedule(m.int_subscription_periods, m.stg_plans)


def billing_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    # A period grows into many charges, so periods are dealt out first.
    periods = deal(m.int_subscription_periods, "subscription_id")
    return lifecycle.billing_reconciliation(lifecycle.billing_schedule(periods, m.stg_plans), m.stg_payments)


def periods_from_events(spark: SparkSession, folder: str) -> DataFrame:
    return lifecycle.periods_from_events(_models(spark, folder).int_mrr_movements)


def history_vs_events_diff(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return lifecycle.history_vs_events_diff(m.stg_subscriptions, lifecycle.periods_from_events(m.int_mrr_movements))


def lifecycle_rates(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return lifecycle.lifecycle_rates(m.int_subscription_periods, m.int_mrr_movements, m.stg_plans)


def time_to_churn(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return lifecycle.time_to_churn(m.int_customer_cohorts, m.int_mrr_movements)


def overlapping_periods_check(spark: SparkSession, folder: str) -> DataFrame:
    return lifecycle.overlapping_periods_check(_models(spark, folder).stg_subscriptions)


def tier_mix_projection(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    rates = lifecycle.lifecycle_rates(m.int_subscription_periods, m.int_mrr_movements, m.stg_plans)
    return lifecycle.tier_mix_projection(rates, m.int_mrr_movements, m.stg_plans,
                                         month_end.mrr_by_tier_month(m.int_subscription_periods))


def customer_service_spells(spark: SparkSession, folder: str) -> DataFrame:
    return service_spells.customer_service_spells(_models(spark, folder).stg_subscriptions)


def month_close_restatements(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return month_close.month_close_restatements(staging.arrived_events(m.raw.subscription_events), m.stg_subscriptions, m.stg_plans)


def orphan_event_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Also publishes all events, with repaired ids, under a fresh work folder."""
    m = _models(spark, folder)
    target = work_dir(spark, "orphan-repair")
    publish(orphan_repair.orphan_event_repair(staging.arrived_events(m.raw.subscription_events), m.stg_subscriptions),
            f"{target}/repairs")
    repairs = read_current(spark, f"{target}/repairs")
    publish(orphan_repair.repaired_events(m.raw.subscription_events, repairs), f"{target}/subscription_events")
    return repairs


# ---------------------------------------------------------------- data quality
def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_unique_keys(_models(spark, folder).raw)


def check_not_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_not_null_keys(_models(spark, folder).raw)


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_accepted_values(_models(spark, folder).raw)


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_relationships(_models(spark, folder).raw)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quality_report(_models(spark, folder).raw)


def staging_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Writes accepted and quarantined rows under a fresh folder of the session's
    checkpoint location and returns the failure counts."""
    return quality.staging_quarantine(_models(spark, folder).raw, work_dir(spark, "quarantine"))


# ---------------------------------------------------------------- loading, export and build
def csv_export_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Exports the raw tables as CSV under a fresh work folder and checks the round trip."""
    raw = _models(spark, folder).raw
    tables = {name: raw.table(name) for name in RAW_TABLES}
    return csv.roundtrip_report(spark, tables, work_dir(spark, "csv-export"))


def warehouse_build(spark: SparkSession, folder: str) -> DataFrame:
    """Builds every model and publishes the marts under a fresh work folder."""
    return warehouse.build(_models(spark, folder).raw, work_dir(spark, "warehouse"))


def ltv_percentiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return customer_reports.ltv_percentiles_approx(_models(spark, folder).dim_customers)


# ---------------------------------------------------------------- forecasts
def mrr_forecast_12m(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    rates = lifecycle.lifecycle_rates(m.int_subscription_periods, m.int_mrr_movements, m.stg_plans)
    return forecast.mrr_forecast_12m(rates, m.int_mrr_movements, m.stg_plans,
                                     month_end.mrr_by_tier_month(m.int_subscription_periods))


def mrr_forecast_ranges(spark: SparkSession, folder: str) -> DataFrame:
    return forecast_ranges.mrr_forecast_ranges(_models(spark, folder).int_subscription_periods)


def churn_propensity(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return forecast.churn_propensity(m.int_subscription_periods, m.int_mrr_movements,
                                     staging.clean_payments(m.raw.payments), m.stg_plans, m.stg_customers)


def customer_cash_forecast(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return cash_forecast.customer_cash_forecast(m.stg_customers, m.stg_subscriptions, m.stg_plans, m.stg_payments)
