"""Physical plans: filters reach the scan, columns are pruned, reports stay
in the JVM, and top-k does not sort everything."""

import re

from precoflow.plans import audits, family_means, reports


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_filter_and_pruning_reach_the_scan(spark, data_root):
    df = reports.run_top_stations(spark, f"{data_root}/sf0.01")
    text = plan(df)
    assert "PushedFilters: [" in text and "In(product, [DIESEL,ETANOL,GASOLINA])" in text
    assert "EqualTo(state,SP)" in text
    assert "ReadSchema: struct<state:string,station:string,product:string,price_raw:string>" in text
    assert "TakeOrderedAndProject" in text


def test_reports_run_without_python(spark, data_root):
    for run in (reports.run_product_price_stats, reports.run_station_rank_in_state,
                reports.run_top_districts_per_city, family_means.run_state_family_means_all):
        text = plan(run(spark, f"{data_root}/sf0.01"))
        for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
            assert node not in text, (run.__name__, node)


def test_exact_median_shuffles_distinct_values_once_more(spark, data_root):
    text = plan(reports.run_product_price_stats(spark, f"{data_root}/sf0.01"))
    assert text.count("Exchange hashpartitioning") == 2
    assert "partial_count" in text


def test_per_group_top_k_limits_before_the_shuffle(spark, data_root):
    df = reports.run_top_stations_per_state(spark, f"{data_root}/sf0.01")
    df.collect()
    assert "WindowGroupLimit" in plan(df)


def test_outlier_quotes_are_read_once_and_never_shuffled(spark, data_root):
    from precoflow.plans import outliers

    df = outliers.run_price_outlier_quotes(spark, f"{data_root}/sf0.01")
    text = plan(df)
    assert "BroadcastHashJoin" in text
    assert text.count("FileScan parquet") == 1
    assert "Exchange hashpartitioning" not in text


def test_listing_diff_broadcasts_the_snapshot_index(spark, data_root):
    from precoflow.plans import folder_jobs

    df = folder_jobs.run_new_files(spark, f"{data_root}/sf0.01")
    text = plan(df)
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text


def test_bulk_load_rebalances_by_state(spark, data_root):
    from precoflow.sources.lines import named_scan

    rows = named_scan(spark.read.parquet(f"{data_root}/sf0.001/price_lines.parquet")).hint("rebalance", "state")
    assert "REBALANCE_PARTITIONS_BY_COL" in plan(rows)


def test_report_suite_scans_the_quotes_once(spark, data_root):
    text = plan(reports.run_fuel_report_suite(spark, f"{data_root}/sf0.001"))
    assert "FileScan" not in text


def test_a_huge_count_does_not_end_the_merge(spark):
    lines = spark.createDataFrame([(1, "a\t6.0\t9223372036854775807"), (1, "a\t3.0\t5"), (2, "b\t9\t2")], "task_id bigint, line string")
    assert sorted(map(tuple, family_means.merge_partial_lines(lines).collect())) == [("a", "0.00"), ("b", "4.50")]


def test_repeated_rows_are_grouped_without_the_texts_they_do_not_return(spark):
    """Rows that differ only in a null, an empty text or a text's place are no copies."""
    columns = ["source_file", "station_tax_id", "product", "collected_on", "price_raw", "street", "district"]
    shown = ("a.csv", None, "ETANOL", "01/02/2024", "3,99")
    places = [("x", None), (None, "x"), ("x", ""), ("", "x"), ("xy", "z"), ("x", "yz"), (None, None), ("1:x", ""), ("", "1:x")]
    rows = [(*shown, *p, at) for p in places for at in (1, 2)] + [(*shown, *p, 1) for p in places[:2] for _ in range(2)] + [(*shown, "x", "", 2)]
    found = audits.repeated_quote_rows(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns) + ", landed_at long"))
    assert sorted(r.copies for r in found.collect()) == [2, 3, 3]
    assert {tuple(r)[:5] for r in found.collect()} == {shown}
    exchange = re.search(r"Exchange hashpartitioning\((.*?)\), ENSURE", plan(found))[1]
    assert "source_file" in exchange and "street" not in exchange and "district" not in exchange
