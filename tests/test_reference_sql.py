"""Every job that has reference SQL returns what the SQL returns, on the
regular tables and on the small copy with nulls, repeats and repeated keys."""

import pytest

from precoflow.plans import (
    audits, corrections, family_means, folder_jobs, landing, operator_jobs, outliers, quotes, reports, series,
)
from precoflow.plans.reference_sql import reference_sql
from precoflow.streaming import jobs as streaming_jobs
from tests.compare import diff, duckdb_rows

JOBS = {
    "base_quotes": quotes.run_base_quotes,
    "clean_prices_currency": quotes.run_clean_prices_currency,
    "clean_prices_plain": quotes.run_clean_prices_plain,
    "product_price_stats": reports.run_product_price_stats,
    "product_price_stats_by_state": reports.run_product_price_stats_by_state,
    "top_stations": reports.run_top_stations,
    "top_state_product": reports.run_top_state_product,
    "brand_max_price": reports.run_brand_max_price,
    "brand_max_price_preview": reports.run_brand_max_price_preview,
    "most_expensive_city": reports.run_most_expensive_city,
    "cheapest_city": reports.run_cheapest_city,
    "diesel_city_ranking": reports.run_diesel_city_ranking,
    "top_districts": reports.run_top_districts,
    "station_product_mean": reports.run_station_product_mean,
    "state_product_mean": reports.run_state_product_mean,
    "city_product_mean": reports.run_city_product_mean,
    "state_product_median": reports.run_state_product_median,
    "station_price_spread": reports.run_station_price_spread,
    "state_brand_max_price": reports.run_state_brand_max_price,
    "top_stations_per_state": reports.run_top_stations_per_state,
    "cheapest_stations_per_city": reports.run_cheapest_stations_per_city,
    "station_rank_in_state": reports.run_station_rank_in_state,
    "cheapest_city_per_state": reports.run_cheapest_city_per_state,
    "top_districts_per_city": reports.run_top_districts_per_city,
    "brand_price_ranking": reports.run_brand_price_ranking,
    "state_ranking_by_product": reports.run_state_ranking_by_product,
    "yearly_product_stats": series.run_yearly_product_stats,
    "monthly_state_product_mean": series.run_monthly_state_product_mean,
    "product_yearly_change": series.run_product_yearly_change,
    "unparseable_price_audit": audits.run_unparseable_price_audit,
    "arrival_manifest": audits.run_arrival_manifest,
    "repeated_quote_rows": audits.run_repeated_quote_rows,
    "file_quality_report": audits.run_file_quality_report,
    "state_family_mean_quotes": family_means.run_state_family_mean_quotes,
    "state_family_mean": family_means.run_state_family_mean,
    "state_family_means_all": family_means.run_state_family_means_all,
    "sp_diesel_partials": family_means.run_sp_diesel_partials,
    "partials_scan": family_means.run_partials_scan,
    "merge_partial_means": family_means.run_merge_partial_means,
    "partial_means_tsv": family_means.run_partial_means_tsv,
    "csv_positional_scan": landing.run_csv_positional_scan,
    "drop_header_rows": landing.run_drop_header_rows,
    "drop_short_rows": landing.run_drop_short_rows,
    "csv_dir_scan": landing.run_csv_dir_scan,
    "bulk_load": landing.run_bulk_load,
    "new_files": folder_jobs.run_new_files,
    "latest_new_file": folder_jobs.run_latest_new_file,
    "settled_files": folder_jobs.run_settled_files,
    "batch_completeness": folder_jobs.run_batch_completeness,
    "download_watch": folder_jobs.run_download_watch,
    "download_outcomes": folder_jobs.run_download_outcomes,
    "streaming_product_stats": streaming_jobs.run_streaming_product_stats,
    "streaming_state_family_mean": streaming_jobs.run_streaming_state_family_mean,
    "streaming_new_files": streaming_jobs.run_streaming_new_files,
    "incremental_ingest": streaming_jobs.run_incremental_ingest,
    "brand_unbranded_gap": reports.run_brand_unbranded_gap,
    "price_outlier_quotes": outliers.run_price_outlier_quotes,
    "station_price_changes": series.run_station_price_changes,
    "weekly_state_price_index": series.run_weekly_state_price_index,
    "state_price_dispersion": series.run_state_price_dispersion,
    "station_competition_index": series.run_station_competition_index,
    "corrected_prices": corrections.run_corrected_prices,
    "tsv_sink": operator_jobs.run_tsv_sink,
    "report_preview": operator_jobs.run_report_preview,
    "filter_in_list": operator_jobs.run_filter_in_list,
    "filter_equals_and": operator_jobs.run_filter_equals_and,
    "filter_not_null": operator_jobs.run_filter_not_null,
    "filter_normalized_equals": operator_jobs.run_filter_normalized_equals,
    "filter_contains": operator_jobs.run_filter_contains,
    "drop_unparseable": operator_jobs.run_drop_unparseable,
    "project_keyed_partial": operator_jobs.run_project_keyed_partial,
    "group_mean": operator_jobs.run_group_mean,
    "group_mean_multi_key": operator_jobs.run_group_mean_multi_key,
    "group_stddev": operator_jobs.run_group_stddev,
    "group_max": operator_jobs.run_group_max,
    "sort_desc": operator_jobs.run_sort_desc,
    "top_k": operator_jobs.run_top_k,
    "bottom_k": operator_jobs.run_bottom_k,
    "strip_currency": operator_jobs.run_strip_currency,
    "decimal_comma": operator_jobs.run_decimal_comma,
    "cast_price": operator_jobs.run_cast_price,
}


def test_every_reference_query_has_a_job():
    assert set(reference_sql()) == set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    df = JOBS[name](spark, data_dir)
    rows = [tuple(r) for r in df.collect()]
    cols, expected = duckdb_rows(data_dir, reference_sql()[name])
    assert list(df.columns) == cols
    extra, missing = diff(rows, expected)
    assert not extra and not missing, (list(extra)[:3], list(missing)[:3])
