"""Jobs against their reference SQL on DuckDB, over the shared tables and odd rows."""

from __future__ import annotations

import pytest

from cabcarbon.plans import analytics as an
from cabcarbon.plans import factor_history, flows, monthly_changes, ride_sharing, road_use
from cabcarbon.plans import quality as qa
from tests.conftest import assert_matches_sql

CASES = [
    (an.largest_trip_co2, an.LARGEST_TRIP_CO2_SQL, False),
    (an.co2_by_hour, an.CO2_BY_HOUR_SQL, False),
    (an.co2_by_weekday, an.CO2_BY_WEEKDAY_SQL, False),
    (an.co2_by_week, an.CO2_BY_WEEK_SQL, False),
    (an.co2_by_month, an.CO2_BY_MONTH_SQL, False),
    (an.hour_extremes, an.HOUR_EXTREMES_SQL, False),
    (an.weekday_extremes, an.WEEKDAY_EXTREMES_SQL, False),
    (an.week_extremes, an.WEEK_EXTREMES_SQL, False),
    (an.month_extremes, an.MONTH_EXTREMES_SQL, False),
    (an.extremes_by_average, an.EXTREMES_BY_AVERAGE_SQL, False),
    (an.monthly_co2_series, an.MONTHLY_CO2_SERIES_SQL, True),
    (an.emissions_report, an.EMISSIONS_REPORT_SQL, False),
    (an.yearly_co2_series, an.YEARLY_CO2_SERIES_SQL, True),
    (an.fleet_month_summary, an.FLEET_MONTH_SUMMARY_SQL, False),
    (an.daily_co2_series, an.DAILY_CO2_SERIES_SQL, False),
    (an.hour_weekday_co2_matrix, an.HOUR_WEEKDAY_CO2_MATRIX_SQL, False),
    (an.co2_by_vendor_month, an.CO2_BY_VENDOR_MONTH_SQL, False),
    (an.fleet_share_by_month, an.FLEET_SHARE_BY_MONTH_SQL, False),
    (an.cumulative_co2_by_month, an.CUMULATIVE_CO2_BY_MONTH_SQL, False),
    (an.month_over_month_change, an.MONTH_OVER_MONTH_CHANGE_SQL, False),
    (an.year_over_year_change, an.YEAR_OVER_YEAR_CHANGE_SQL, False),
    (an.rolling_28day_co2, an.ROLLING_28DAY_CO2_SQL, False),
    (an.co2_rollup_fleet_year_month, an.CO2_ROLLUP_FLEET_YEAR_MONTH_SQL, False),
    (an.fleet_month_pivot, an.FLEET_MONTH_PIVOT_SQL, True),
    (an.co2_trend_fit, an.CO2_TREND_FIT_SQL, False),
    (an.top_trips_by_month, an.TOP_TRIPS_BY_MONTH_SQL, False),
    (an.busiest_days, an.BUSIEST_DAYS_SQL, False),
    (an.hour_rank_by_co2, an.HOUR_RANK_BY_CO2_SQL, False),
    (an.peak_hour_per_day, an.PEAK_HOUR_PER_DAY_SQL, False),
    (an.co2_by_passenger_count, an.CO2_BY_PASSENGER_COUNT_SQL, False),
    (an.co2_by_pickup_zone, an.CO2_BY_PICKUP_ZONE_SQL, False),
    (an.top_zone_pairs_by_co2, an.TOP_ZONE_PAIRS_BY_CO2_SQL, False),
    (an.co2_by_dropoff_zone, an.CO2_BY_DROPOFF_ZONE_SQL, False),
    (an.speed_percentiles, an.SPEED_PERCENTILES_SQL, False),
    (an.trip_co2_histogram, an.TRIP_CO2_HISTOGRAM_SQL, False),
    (flows.borough_flow_report, flows.BOROUGH_FLOW_REPORT_SQL, False),
    (flows.hourly_emission_inventory, flows.HOURLY_EMISSION_INVENTORY_SQL, False),
    (factor_history.enrich_with_dated_factors, factor_history.ENRICH_WITH_DATED_FACTORS_SQL, False),
    (road_use.peak_trips_on_road, road_use.PEAK_TRIPS_ON_ROAD_SQL, False),
    (ride_sharing.shared_ride_savings, ride_sharing.SHARED_RIDE_SAVINGS_SQL, False),
    (monthly_changes.co2_change_drivers, monthly_changes.CO2_CHANGE_DRIVERS_SQL, False),
    (monthly_changes.monthly_co2_restatements, monthly_changes.MONTHLY_CO2_RESTATEMENTS_SQL, False),
    (qa.raw_row_counts, qa.RAW_ROW_COUNTS_SQL, False),
    (qa.violation_counts, qa.VIOLATION_COUNTS_SQL, False),
    (qa.count_duplicates, qa.COUNT_DUPLICATES_SQL, False),
    (qa.cleaning_funnel, qa.CLEANING_FUNNEL_SQL, False),
    (qa.late_trip_counts, qa.LATE_TRIP_COUNTS_SQL, False),
    (qa.cross_file_duplicates, qa.CROSS_FILE_DUPLICATES_SQL, False),
    (qa.emission_factor_check, qa.EMISSION_FACTOR_CHECK_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf001, job, sql, ordered):
    assert_matches_sql(job(spark, sf001), sql, sf001, ordered)


ODD_CASES = [c for c in CASES if c[0].__name__ in {
    "co2_by_hour", "emission_factor_check", "count_duplicates", "violation_counts", "cleaning_funnel",
    "month_extremes", "top_trips_by_month", "late_trip_counts", "co2_by_passenger_count", "speed_percentiles",
    "raw_row_counts", "cross_file_duplicates", "co2_rollup_fleet_year_month", "emissions_report",
    "borough_flow_report", "hourly_emission_inventory", "enrich_with_dated_factors",
    "peak_trips_on_road", "shared_ride_savings", "co2_change_drivers", "monthly_co2_restatements",
}]


@pytest.mark.parametrize("job,sql,ordered", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_job_matches_reference_sql_on_odd_rows(spark, odd, job, sql, ordered):
    assert_matches_sql(job(spark, odd), sql, odd, ordered)
