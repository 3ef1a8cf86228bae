"""Validate approximate queries against their error bounds and models against held-out data."""

from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from presstally.models import curves, forecast
from presstally.models.product_lines import predict_product_lines
from presstally.queries import catalog, digital, titles, titles_sql
from presstally.sources.tables import read_table, read_tables
from tests.awkward import generate_edge_case_tables
from tests.helpers import (
    assert_same_rows,
    run_sql,
    read_stored_rows,
    table,
    collect_tuples,
    write_tables,
)


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1", "awkward"])
def data(request, spark, data_root, tmp_path_factory) -> str:
    if request.param == "awkward":
        return write_tables(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=2)
        )
    return str(data_root / request.param)


def sum_units_by_year(data_dir: str) -> dict[int, Counter]:
    units = {}
    for sale in read_stored_rows(data_dir, "print_sales"):
        year_label = sale["report_year"]
        if (
            sale["isbn_13"] is not None
            and len(year_label) == 4
            and year_label.isdigit()
        ):
            units.setdefault(sale["isbn_13"], Counter())[int(year_label)] += (
                sale["net_quantity"] or 0
            )
    return units


def test_approx_distinct_products_are_within_five_percent(spark, data):
    groups = {}
    for sale in read_stored_rows(data, "digital_sales"):
        year = sale["report_year"]
        marketplace = sale["marketplace"]
        for key in (
            ("marketplace", year, marketplace),
            ("year", year, None),
            ("all", None, None),
        ):
            groups.setdefault(key, []).append(sale)
    for row in digital.approx_distinct_products(spark, data).collect():
        sales = groups.pop(row[:3])
        assert row.lines == len(sales) and row.products == row.asins + row.isbns
        for column, estimate in (("asin", row.asins), ("isbn", row.isbns)):
            exact_count = len({sale[column] for sale in sales} - {None})
            assert abs(estimate - exact_count) <= 0.05 * exact_count
    assert not groups


def test_approx_bestsellers_include_heavy_hitters_and_exclude_low_sellers(spark, data):
    units, totals = Counter(), Counter()
    for sale in read_stored_rows(data, "digital_sales"):
        if (
            None not in (sale["asin"], sale["report_year"])
            and (sale["units_sold"] or 0) > 0
        ):
            units[sale["report_year"], sale["asin"]] += sale["units_sold"]
            totals[sale["report_year"]] += sale["units_sold"]
    for year, asin, estimate, total in digital.approx_bestsellers(
        spark, data
    ).collect():
        exact_units = units.pop((year, asin))
        assert total == totals[year] and exact_units >= 0.00075 * total
        assert 0 <= exact_units - estimate <= 0.00025 * total
    assert all(n < 0.001 * totals[year] for (year, _), n in units.items())


def test_approx_quantile_rank_error_is_within_one_percent(spark, data):
    title_years = run_sql(data, titles_sql.TITLE_YEAR_SALES).to_pandas()
    scopes = {
        "all": title_years.usd,
        "frontlist": title_years.usd[title_years.months_in_print < 12],
    }
    estimates = titles.approx_revenue_quantiles(spark, data).collect()
    assert len(estimates) == 10
    for scope, percentile, n, estimate in estimates:
        usd = scopes[scope]
        assert n == len(usd)
        assert (usd < estimate).sum() <= n * (percentile + 1) / 100 + 1
        assert (usd <= estimate).sum() >= n * (percentile - 1) / 100 - 1


def test_forecast_outperforms_naive_baseline(spark, data):
    result_df = titles.forecast_edition_units(spark, data)
    expected = [
        dict(
            isbn_13=isbn,
            last_units=max(units[2019], 0),
            actual_units=max(units[2020], 0),
        )
        for isbn, units in sum_units_by_year(data).items()
        if 2019 in units
    ]
    assert_same_rows(result_df.drop("predicted_units"), expected)
    _, baseline, actual, predicted = np.log1p(np.array(collect_tuples(result_df)).T)
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    if len(expected) >= 400:
        assert np.linalg.norm(predicted - actual) <= 0.95 * np.linalg.norm(
            baseline - actual
        )


def test_forecast_has_no_future_data_leakage(spark, sample):
    sales_df, catalog_df = read_tables(spark, sample, "print_sales", "title_catalog")
    history_df = sales_df.where(
        "report_year IN ('2015', '2016', '2017', '2018', '2019')"
    ).repartition(5)
    with_future, without_future = (
        sorted(
            collect_tuples(
                forecast.forecast_edition_units(df, catalog_df, 2020, 2015),
                "isbn_13",
                "predicted_units",
            )
        )
        for df in (sales_df, history_df)
    )
    assert with_future == without_future


@pytest.mark.parametrize(
    ("history", "expected"), [({2019: 7}, 7), ({2018: 15, 2019: 7}, 3)]
)
def test_forecast_with_one_or_two_years_of_history(spark, history, expected):
    sales = [dict(report_year=str(year), net_quantity=n) for year, n in history.items()]
    result_df = forecast.forecast_edition_units(
        table(spark, "print_sales", *sales), table(spark, "title_catalog"), 2020, 2015
    )
    assert collect_tuples(result_df) == [(1, 7, 0, expected)]


def test_sales_curves_form_compact_clusters(spark, data):
    expected = []
    for isbn, units in sum_units_by_year(data).items():
        first_year = min(+units, default=9999)
        if first_year <= 2017:
            curve = np.array([(+units)[first_year + offset] for offset in range(4)])
            expected.append(
                dict(
                    zip(curves.SHARE_COLUMNS, (curve / curve.sum()).tolist()),
                    isbn_13=isbn,
                )
            )
    result_df = titles.cluster_sales_curves(spark, data)
    assert_same_rows(result_df.drop("cluster"), expected)

    rows = np.array(collect_tuples(result_df, *curves.SHARE_COLUMNS, "cluster"))
    shares = rows[:, :4]
    clusters = rows[:, 4].astype(int)
    assert set(clusters) == {0, 1, 2, 3}
    centroids = np.array(
        [shares[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    squared_distances = ((shares[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == clusters).mean() >= 0.95
    assert ((shares - centroids[clusters]) ** 2).sum() <= 0.5 * (
        (shares - shares.mean(axis=0)) ** 2
    ).sum()


def test_clusters_do_not_depend_on_partitioning(spark, sample):
    curves_df = curves.sales_curves(read_table(spark, sample, "print_sales"), 2020)
    expected, actual = (
        sorted(collect_tuples(curves.cluster_sales_curves(df)))
        for df in (curves_df, curves_df.repartition(7))
    )
    assert expected == actual


def test_single_curve_forms_one_cluster(spark):
    curves_df = curves.sales_curves(
        table(spark, "print_sales", dict(report_year="2015")), 2020
    )
    assert collect_tuples(curves.cluster_sales_curves(curves_df)) == [
        (1, 1, 0, 0, 0, 0)
    ]


def test_product_line_classifier_outperforms_majority_class_on_held_out_books(
    spark, data
):
    entries = read_stored_rows(data, "title_catalog")
    training_counts = Counter(
        entry["product_line"]
        for entry in entries
        if entry["product_line"] is not None
        and (entry["pub_date"] or date.min).year < 2020
    )
    predictions = catalog.predict_product_line(spark, data).collect()
    assert len(predictions) == len(entries) - training_counts.total()
    for row in predictions:
        assert row.role == ("unlabelled" if row.product_line is None else "held_out")
        assert row.predicted_line in training_counts and 0 <= row.confidence <= 1
    if training_counts.total() >= 500:
        held_out = [row for row in predictions if row.role == "held_out"]
        model_correct = sum(row.predicted_line == row.product_line for row in held_out)
        baseline_correct = sum(
            row.product_line == max(training_counts, key=training_counts.get)
            for row in held_out
        )
        assert model_correct - baseline_correct >= 0.25 * len(held_out)


def test_held_out_labels_do_not_affect_predictions(spark, sample):
    catalog_df = read_table(spark, sample, "title_catalog")
    cutoff = date(2020, 1, 1)
    relabelled_df = catalog_df.withColumn(
        "product_line",
        F.when(F.col("pub_date") >= cutoff, "Other").otherwise(F.col("product_line")),
    )
    expected, actual = (
        sorted(
            collect_tuples(
                predict_product_lines(df, cutoff),
                "row_ord",
                "predicted_line",
                "confidence",
            )
        )
        for df in (catalog_df, relabelled_df.repartition(3))
    )
    assert expected == actual


@pytest.mark.parametrize(("known", "expected"), [([], None), ([{}], "History")])
def test_predictions_with_zero_or_one_labelled_entry(spark, known, expected):
    catalog_df = table(
        spark, "title_catalog", dict(product_line=None, title=None), *known
    )
    assert (
        predict_product_lines(catalog_df, date(2020, 1, 1)).first().predicted_line
        == expected
    )


@pytest.mark.parametrize(
    "query",
    [
        digital.approx_bestsellers,
        titles.approx_revenue_quantiles,
        titles.forecast_edition_units,
        titles.cluster_sales_curves,
        catalog.predict_product_line,
        catalog.recoverable_royalties,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path)).collect() == []


def test_approx_distinct_products_returns_only_grand_total_for_empty_input(
    spark, tmp_path
):
    result_df = digital.approx_distinct_products(spark, write_tables(tmp_path))
    assert collect_tuples(result_df) == [("all", None, None, 0, 0, 0, 0)]


def test_near_identical_curves_still_form_four_clusters(spark):
    share_exprs = [
        f"0.25 + 1e-7 * {offset}" for offset in ("id", "-id", "(id % 7)", "-(id % 7)")
    ]
    curves_df = (
        spark.range(300)
        .selectExpr("id", *share_exprs)
        .toDF("isbn_13", *curves.SHARE_COLUMNS)
    )
    cluster_sizes = Counter(
        collect_tuples(curves.cluster_sales_curves(curves_df), "cluster")
    )
    assert len(cluster_sizes) == 4 and min(cluster_sizes.values()) > 60


def test_classifier_does_not_truncate_classes_or_vocabulary(spark):
    # The discriminating token is the rarest in a vocabulary of over 36,000 tokens.
    def make_filler_text(index: int) -> str:
        return " ".join(f"w{index // 4}x{n}" for n in range(360))

    labelled = [
        dict(title=f"topic{n}", blurb=make_filler_text(n), product_line=f"L{n}")
        for n in range(400)
    ]
    unlabelled = [dict(title=f"topic{n}", product_line=None) for n in range(400)]
    predictions_df = predict_product_lines(
        table(spark, "title_catalog", *labelled, *unlabelled), date(2020, 1, 1)
    )
    assert sorted(collect_tuples(predictions_df, "row_ord", "predicted_line")) == [
        (401 + n, f"L{n}") for n in range(400)
    ]


def test_predicted_line_is_null_without_training_data(spark):
    catalog_df = table(spark, "title_catalog", dict(product_line=None))
    assert collect_tuples(predict_product_lines(catalog_df, date.max)) == [
        (1, "unlabelled", None, None, 0)
    ]
