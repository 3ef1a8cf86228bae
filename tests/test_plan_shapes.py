"""Tests for the physical plans of specific queries.

Every DataFrame that the test suite writes or compares is also checked by `find_plan_violations`.
"""

import re

from presstally.queries import digital, royalties, titles
from tests.helpers import configured
from tests.plan_checks import (
    FORBIDDEN_PATTERNS,
    get_final_plan,
    get_physical_plan,
    find_plan_violations,
)

NO_BROADCAST_CONFIG = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_detects_forbidden_plan_patterns(spark):
    spark.udf.register("row_by_row", lambda value: value, "bigint")
    violating_df = spark.sql("""SELECT sum(a.id) OVER (ORDER BY a.id), row_by_row(b.id),
            (SELECT percentile(id, 0.5) FROM range(9))
        FROM range(9) a, range(9) b""")
    assert find_plan_violations(violating_df.coalesce(1)) == FORBIDDEN_PATTERNS.keys()
    for single_partition_df in (
        spark.range(9).repartition(1),
        spark.range(9).repartition(1, "id"),
    ):
        assert find_plan_violations(single_partition_df) == {"all rows in one task"}


def test_royalties_push_down_year_filter_and_broadcast_only_fx_rates(spark, sample):
    with configured(
        spark, NO_BROADCAST_CONFIG | {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        plan = get_physical_plan(royalties.author_royalties(spark, sample))
    assert plan.count("StringContains(report_year,2020)") == 2
    assert plan.count("BroadcastExchange") == 1
    assert not re.search(r"ReadSchema: .*(title|blurb|file_path):", plan)


def test_top_k_queries_apply_limit_before_shuffle(spark, sample):
    with configured(spark, NO_BROADCAST_CONFIG):
        assert "TakeOrderedAndProject" in get_physical_plan(
            titles.top_title_years(spark, sample)
        )
        per_line_plan = get_physical_plan(titles.top_editions_per_line(spark, sample))
    assert re.search(r"WindowGroupLimit .*Partial", per_line_plan)


def test_approximate_queries_scan_sales_once(spark, sample):
    for query, table_name in (
        (digital.approx_bestsellers, "digital_sales"),
        (digital.approx_distinct_products, "digital_sales"),
        (titles.approx_revenue_quantiles, "print_sales"),
    ):
        with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            estimates_df = query(spark, sample)
            assert not find_plan_violations(estimates_df)
            assert get_final_plan(estimates_df).count(f"{table_name}.parquet") == 1
