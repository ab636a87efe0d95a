"""Named analyses over a folder of store tables: each reads what it needs and returns a DataFrame.

Every function here takes (spark, data_dir), where `data_dir` holds the
`user_events`, `user_profile_updates` and `product_catalog` tables, reads them
with their declared schemas and hands them to the operators. Nothing is
collected; the caller decides whether to show, write or count the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import (
    approx,
    baskets,
    breakdowns,
    churn,
    customers,
    demand,
    experiments,
    funnels,
    profile,
    profiles,
    quality,
    recommendations,
    sessions,
    timeseries,
)
from cartwheel.sources.tables import read_product_catalog, read_profile_updates, read_user_events


def _ev(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_user_events(spark, data_dir)


# Profiling
def events_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.events_preview(_ev(spark, data_dir))


def total_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.total_users(_ev(spark, data_dir))


def device_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.device_distribution(_ev(spark, data_dir))


def user_top_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.user_top_device(_ev(spark, data_dir))


def category_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.category_interactions(_ev(spark, data_dir))


def membership_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.membership_distribution(_ev(spark, data_dir))


def duration_by_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.duration_by_event_type(_ev(spark, data_dir))


def event_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.event_type_distribution(_ev(spark, data_dir))


def duration_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.duration_by_device(_ev(spark, data_dir))


def duration_by_device_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.duration_by_device_segment(_ev(spark, data_dir))


def duration_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.duration_by_age_group(_ev(spark, data_dir))


def duration_by_event_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.duration_by_event_age_group(_ev(spark, data_dir))


# Funnels and cohorts
def funnel_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnels.funnel_stage_counts(_ev(spark, data_dir))


def funnel_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnels.funnel_dropoff(_ev(spark, data_dir))


def cohort_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnels.cohort_funnel(_ev(spark, data_dir))


def funnel_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnels.funnel_unique_users(_ev(spark, data_dir))


def funnel_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnels.funnel_by_device(_ev(spark, data_dir))


def funnel_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnels.funnel_by_gender(_ev(spark, data_dir))


def funnel_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnels.funnel_by_age_group(_ev(spark, data_dir))


def funnel_by_traffic_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnels.funnel_by_traffic_source(_ev(spark, data_dir))


def cohort_revenue_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnels.cohort_revenue_retention(_ev(spark, data_dir))


def ordered_session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnels.ordered_session_funnel(_ev(spark, data_dir))


def cart_abandonment_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnels.cart_abandonment_daily(_ev(spark, data_dir))


def cohort_retention_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnels.cohort_retention_monthly(_ev(spark, data_dir))


def time_to_first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnels.time_to_first_purchase(_ev(spark, data_dir))


# Sales over time
def sales_by_month_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.sales_by_month_name(_ev(spark, data_dir))


def sales_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.sales_by_weekday(_ev(spark, data_dir))


def sales_by_month_number(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.sales_by_month_number(_ev(spark, data_dir))


def sales_by_day_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.sales_by_day_of_month(_ev(spark, data_dir))


def sales_trend_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.sales_trend_monthly(_ev(spark, data_dir))


def sales_trend_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.sales_trend_weekly(_ev(spark, data_dir))


def moving_sales_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.moving_sales_7d(_ev(spark, data_dir))


def moving_sales_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.moving_sales_30d(_ev(spark, data_dir))


def sales_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.sales_moving_average(_ev(spark, data_dir))


def mean_period_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.mean_period_sales(_ev(spark, data_dir))


def forecast_sales_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.forecast_sales_7d(_ev(spark, data_dir))


def forecast_sales_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.forecast_sales_30d(_ev(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.forecast_backtest(_ev(spark, data_dir))


def sales_forecast_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.sales_forecast_by_category(_ev(spark, data_dir))


def average_order_value_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.average_order_value_monthly(_ev(spark, data_dir))


def daily_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.daily_kpi_summary(_ev(spark, data_dir))


# Products, channels, places and payments
def category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.category_sales(_ev(spark, data_dir))


def category_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.category_scorecard(_ev(spark, data_dir))


def acquisition_cost_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.acquisition_cost_by_channel(_ev(spark, data_dir))


def users_by_traffic_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.users_by_traffic_source(_ev(spark, data_dir))


def sessions_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.sessions_by_channel(_ev(spark, data_dir))


def users_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.users_by_city(_ev(spark, data_dir))


def avg_sale_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.avg_sale_by_city(_ev(spark, data_dir))


def membership_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.membership_by_city(_ev(spark, data_dir))


def revenue_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.revenue_by_city(_ev(spark, data_dir))


def payment_method_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.payment_method_distribution(_ev(spark, data_dir))


def payment_method_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.payment_method_revenue_share(_ev(spark, data_dir))


def channel_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.channel_revenue(_ev(spark, data_dir))


def new_vs_returning_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.new_vs_returning_sales(_ev(spark, data_dir))


def events_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.events_by_hour(_ev(spark, data_dir))


def category_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.category_monthly_sales(_ev(spark, data_dir))


def top_bottom_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.top_bottom_products(_ev(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.top_products_per_category(_ev(spark, data_dir))


def channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.channel_attribution(_ev(spark, data_dir))


def product_revenue_with_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.product_revenue_with_catalog(_ev(spark, data_dir), read_product_catalog(spark, data_dir))


def orphan_product_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.orphan_product_events(_ev(spark, data_dir), read_product_catalog(spark, data_dir))


# Customers
def monthly_arpu(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.monthly_arpu(_ev(spark, data_dir))


def customer_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_ltv(_ev(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.rfm_scores(_ev(spark, data_dir))


def rfm_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.rfm_segment_summary(_ev(spark, data_dir))


def spend_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.spend_segments(_ev(spark, data_dir))


def spend_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.spend_segment_summary(_ev(spark, data_dir))


def repeat_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.repeat_purchase_rate(_ev(spark, data_dir))


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.user_activity_summary(_ev(spark, data_dir))


def ltv_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.ltv_prediction(_ev(spark, data_dir))


# Experiments
def ab_test_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.ab_test_summary(_ev(spark, data_dir))


def ab_conversion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.ab_conversion_lift(_ev(spark, data_dir))


def ab_lift_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.ab_lift_by_device(_ev(spark, data_dir))


def ab_test_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.ab_test_significance(_ev(spark, data_dir))


# Sessions
def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_summary(_ev(spark, data_dir))


def sessionize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.sessionize_events(_ev(spark, data_dir))


# Approximate aggregates
def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_daily_active_users(_ev(spark, data_dir))


def approx_users_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_users_by_city(_ev(spark, data_dir))


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_duration_percentiles(_ev(spark, data_dir))


def approx_top_viewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_viewed_products(_ev(spark, data_dir))


# Data quality and profiles
def event_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.event_quality_report(_ev(spark, data_dir))


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quarantine_summary(_ev(spark, data_dir))


def current_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.current_user_profiles(read_profile_updates(spark, data_dir))


def user_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.user_profile_history(read_profile_updates(spark, data_dir))


def events_with_profile_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.events_with_profile_asof(_ev(spark, data_dir), read_profile_updates(spark, data_dir))


# Sessions in detail
def product_affinity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.product_affinity_pairs(_ev(spark, data_dir))


def session_next_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.session_next_events(_ev(spark, data_dir))


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.churn_prediction(_ev(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommendations.product_recommendations(_ev(spark, data_dir), read_product_catalog(spark, data_dir))


# Growth and dashboards
def user_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.user_growth_accounting(_ev(spark, data_dir))


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.dashboard_cube(_ev(spark, data_dir))


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.product_demand_forecast(_ev(spark, data_dir), read_product_catalog(spark, data_dir))
