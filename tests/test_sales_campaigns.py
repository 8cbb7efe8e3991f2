"""Sales and campaign jobs against their reference SQL, plus hand-made cases."""

from __future__ import annotations

import pytest
from pyspark.sql import Row

from tradelens import jobs
from tradelens.operators import campaigns as c
from tradelens.operators import sales as s
from tradelens.operators.sales_history import bought_together
from tradelens.plans.dashboard import sales_dashboard

from table_checks import assert_same_rows, duck, duck_rows, spark_rows

CASES = [
    (jobs.sales_kpis, s.SALES_KPIS_SQL),
    (jobs.sales_by_region, s.SALES_BY_REGION_SQL),
    (jobs.sales_by_category, s.SALES_BY_CATEGORY_SQL),
    (jobs.sales_by_subcategory, s.SALES_BY_SUBCATEGORY_SQL),
    (jobs.loss_making_subcategories, s.LOSS_MAKING_SUBCATEGORIES_SQL),
    (jobs.seasonal_allocation, s.SEASONAL_ALLOCATION_SQL),
    (jobs.best_subcategory, s.BEST_SUBCATEGORY_SQL),
    (jobs.least_profitable_region, s.LEAST_PROFITABLE_REGION_SQL),
    (jobs.campaign_cost_clean, c.CAMPAIGN_COST_CLEAN_SQL),
    (jobs.campaign_ctr, c.CAMPAIGN_CTR_SQL),
    (jobs.channel_performance, c.CHANNEL_PERFORMANCE_SQL),
    (jobs.campaign_totals, c.CAMPAIGN_TOTALS_SQL),
    (jobs.top_campaigns, c.TOP_CAMPAIGNS_SQL),
    (jobs.bottom_campaigns, c.BOTTOM_CAMPAIGNS_SQL),
    (jobs.best_worst_channel, c.BEST_WORST_CHANNEL_SQL),
    (jobs.budget_recommendations, c.BUDGET_RECOMMENDATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("which", ["root", "odd_root"])
def test_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(spark_rows(job(spark, folder)), duck_rows(duck(folder), sql), rel=1e-9)


def test_kpis_empty_input_is_zeros(spark):
    empty = spark.createDataFrame([], "sales double, profit double, quantity long, discount double")
    assert s.sales_kpis(empty).collect() == [Row(total_sales=0.0, total_profit=0.0, total_units=0,
                                                 avg_discount_percentage=0.0, profit_margin=0.0)]


def test_seasonal_allocation_example(spark):
    df = spark.createDataFrame([(600.0,), (400.0,), (None,)], "sales double")
    rows = s.seasonal_allocation(df).orderBy("month_no").collect()
    assert rows[0].sales == pytest.approx(70.0)
    assert sum(r.sales for r in rows) == pytest.approx(1100.0)
    assert rows[-1].cumulative_profit == pytest.approx(136.4)


def test_dashboard_sections_agree_with_single_queries(spark, root):
    dash = {(r.section, r.label, r.measure): (r.value, r.text_value)
            for r in sales_dashboard(jobs.t.read_table(spark, root, "order_lines")).collect()}
    for r in jobs.sales_by_subcategory(spark, root).collect():
        assert dash[("subcategory", r.sub_category, "rank")][0] == r.rank
        assert dash[("subcategory", r.sub_category, "sales")][1] == r.category
    kpi = jobs.sales_kpis(spark, root).first()
    assert dash[("kpi", None, "profit_margin")][0] == pytest.approx(kpi.profit_margin)
    for r in jobs.seasonal_allocation(spark, root).collect():
        assert dash[("month", r.month, "cumulative_profit")][0] == pytest.approx(r.cumulative_profit)
    regions = jobs.sales_by_region(spark, root).collect()
    assert len([k for k in dash if k[0] == "region"]) == 2 * len(regions)


def test_ctr_and_cost_rules(spark):
    # Made-up campaign rows for the cleaning rules.
    df = spark.createDataFrame(
        [(1, 5, 0, "$1,250.50"), (2, 1, 10, "n/a"), (3, None, 10, None), (4, 10, 1000, " 12 "), (5, 1, 1, "1d")],
        "campaign_id long, clicks long, impressions long, acquisition_cost string")
    ctr = {r.campaign_id: r.ctr for r in c.campaign_ctr(df).collect()}
    assert ctr == {1: 500.0, 2: 10.0, 3: None, 4: 1.0, 5: 100.0}
    cost = {r.campaign_id: r.acquisition_cost for r in c.campaign_cost_clean(df).collect()}
    assert cost == {1: 1250.5, 2: 0.0, 3: 0.0, 4: 12.0, 5: 0.0}


def test_channel_ctr_is_mean_of_rows(spark):
    df = spark.createDataFrame(
        [(1, "X", 1, 10, 1.0, 0.1, "1"), (2, "X", 10, 1000, 2.0, 0.2, "2"), (3, None, 1, 1, 9.0, 0.3, "3")],
        "campaign_id long, channel_used string, clicks long, impressions long, roi double, "
        "conversion_rate double, acquisition_cost string")
    rows = c.channel_performance(df).collect()
    assert len(rows) == 1 and rows[0].avg_ctr == pytest.approx(5.5)
    assert rows[0].avg_conversion_rate == pytest.approx(15.0)


def test_placeholder_roi_is_repeatable(spark, root):
    a = jobs.placeholder_roi(spark, root)
    b = jobs.placeholder_roi(spark, root).repartition(7)
    assert_same_rows(spark_rows(a), spark_rows(b))
    synthetic = [r.roi for r in a.where("roi_is_synthetic").collect()]
    assert synthetic and all(1.2 <= v < 5.8 for v in synthetic)
    assert len(set(synthetic)) > len(synthetic) // 2


def test_command_line_lists_and_runs_jobs(spark, root, capsys):
    from tradelens.__main__ import job_names, main

    names = job_names()
    assert "sales_dashboard" in names and "similar_products_batch" in names and "churn_model" not in names
    assert main(["sales_kpis", root, "--show", "1"]) == 0
    assert "total_sales" in capsys.readouterr().out


def test_bought_together_with_repeats_and_missing_ids(spark):
    lines = [("1", "A"), ("1", "B"), ("1", "B"), ("2", "C"), ("2", "A"), ("2", "B"), ("3", "A"), ("3", None),
             (None, "A"), (None, "A"), (None, "B"), (None, None), ("", "C"), ("", ""), ("4", None)]
    rows = bought_together(spark.createDataFrame(lines, "order_id string, product_id string")).collect()
    found = {(r.product_id, r.rank): (r.partner_id, r.orders_together, round(r.confidence, 6), round(r.lift, 6)) for r in rows}
    # A has orders 1, 2, 3 and its lines without one; five order ids are known.
    assert found == {
        ("A", 1): ("B", 2, 0.5, round(2 * 5 / (4 * 3), 6)), ("A", 2): ("C", 1, 0.25, round(5 / (4 * 2), 6)),
        ("B", 1): ("A", 2, round(2 / 3, 6), round(2 * 5 / (4 * 3), 6)), ("B", 2): ("C", 1, round(1 / 3, 6), round(5 / (3 * 2), 6)),
        ("C", 1): ("", 1, 0.5, 2.5), ("C", 2): ("A", 1, 0.5, round(5 / (4 * 2), 6)), ("C", 3): ("B", 1, 0.5, round(5 / (3 * 2), 6)),
        ("", 1): ("C", 1, 1.0, 2.5)}


def test_bought_together_does_not_join_lines_by_order(spark, root):
    plan = jobs.bought_together(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "Join [product_id" in plan and "Join [order_id" not in plan
