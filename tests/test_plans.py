"""Plan shape: no Python in the hot path, filters reach the scan, no cross joins."""

from passbook.plans import enrichment, ingestion, queries, summary, trends


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_stays_in_the_jvm(spark, sf001):
    plan = _plan(enrichment.enrich_transactions(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_date_filter_reaches_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = _plan(queries.find_transactions(spark, sf001))
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    assert "GreaterThanOrEqual(date,2025-01-01)" in pushed and "LessThanOrEqual(date,2025-06-30)" in pushed
    assert "GreaterThan(debit,500" in pushed


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(summary.yearly_totals(spark, sf001))
    read = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert read == "struct<date:date,debit:decimal(18,2),credit:decimal(18,2)>"


def test_trends_use_no_cross_join(spark, sf001):
    for job in (trends.expense_trends, trends.category_month_grid, trends.net_trends):
        plan = _plan(job(spark, sf001))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_ingest_has_no_python_and_no_cross_join(spark, sf001):
    plan = _plan(ingestion.ingest_statements(spark, sf001))
    assert "EvalPython" not in plan and "CartesianProduct" not in plan


def test_partitioning_of_the_input_does_not_change_results(spark, sf001):
    from passbook.operators.trends import expense_trends
    from passbook.plans.inputs import enriched

    txns = enriched(spark, sf001)
    one, many = (sorted(expense_trends(df).drop("volatility", "growth_rate").collect(), key=str) for df in (txns.coalesce(1), txns.repartition(7)))
    assert one == many


def test_tables_are_scanned_once(spark, sf001):
    for job in (ingestion.ingest_statements, trends.expense_trends, trends.financial_overview, trends.account_expense_trends):
        df = job(spark, sf001)
        df.collect()
        final = _plan(df).split("== Initial Plan ==")[0]
        assert final.count("FileScan parquet") == 1, job.__name__


def test_row_level_windows_are_partitioned(spark, sf001):
    from passbook.operators.ledger import latest_per_line
    from passbook.plans import merchants
    from passbook.plans.inputs import posted

    for job in (queries.lookup_transactions, merchants.top_merchants_per_account,
                summary.account_top_expenses):
        plan = _plan(job(spark, sf001))
        assert "Window" in plan and "Exchange SinglePartition" not in plan, job.__name__
    assert "WindowGroupLimit" in _plan(latest_per_line(posted(spark, sf001)))


def test_enrichment_needs_no_shuffle_beyond_spreading(spark, sf001):
    plan = _plan(enrichment.enrich_transactions(spark, sf001))
    assert "Window" not in plan and "SortMergeJoin" not in plan and "Exchange hashpartitioning" not in plan


def test_account_financial_overview_sorts_no_grid_rows(spark, sf001):
    plan = _plan(trends.account_financial_overview(spark, sf001))
    assert "Window" not in plan and "Sort [" not in plan


def test_account_category_summary_joins_and_sorts_no_grid_rows(spark, sf001):
    plan = _plan(trends.account_category_summary(spark, sf001))
    assert "Window" not in plan and "Sort [" not in plan and "Join" not in plan


def test_account_expense_trends_sort_no_grid_rows(spark, sf001):
    """The zero-filled grid of many accounts is far larger than the ledger; no task may gather it."""
    plan = _plan(trends.account_expense_trends(spark, sf001))
    assert "Window" not in plan and "Sort [" not in plan
