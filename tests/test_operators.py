import random
from collections import Counter
from itertools import accumulate, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from presstally.operators import joins, reshape, statistics
from presstally.operators.components import connected_components
from presstally.operators.heavy_hitters import heavy_hitters
from presstally.operators.near_matches import find_fuzzy_matches
from presstally.operators.ranking import add_ordered_id, running_total
from presstally.operators.reshape import literal_rows
from presstally.storage import materialize
from tests.helpers import assert_same_rows, configured, collect_tuples, values
from tests.plan_checks import get_final_plan

FORCE_SHUFFLE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def skewed(spark):
    """Return 60,000 rows: a third are identical hot-key rows and a third identical null-key rows."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    return spark.range(60_000, numPartitions=16).selectExpr(key_expr)


@pytest.fixture
def lookup(spark):
    return (
        spark.range(0, 60_000, 7).groupBy(F.col("id").cast("int").alias("key")).count()
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, lookup, how):
    duplicated_df = lookup.union(lookup)
    with configured(spark, FORCE_SHUFFLE_CONFIG):
        salted_counts = Counter(
            collect_tuples(joins.salted_join(skewed, duplicated_df, ["key"], how))
        )
    assert salted_counts == Counter(
        collect_tuples(skewed.join(duplicated_df, "key", how))
    )


def test_salted_join_distributes_hot_and_null_keys(spark, skewed, lookup):
    with configured(
        spark, FORCE_SHUFFLE_CONFIG | {"spark.sql.shuffle.partitions": "32"}
    ):
        joined_df = joins.salted_join(skewed, lookup, ["key"])
        partition_sizes = Counter(
            values(
                joined_df.select("count", F.spark_partition_id().alias("task")), "task"
            )
        )
    assert max(partition_sizes.values()) < 60_000 / 6


def test_hot_key_threshold_decreases_with_more_shuffle_partitions(spark):
    df = spark.range(100_000).selectExpr("if(id < 400, 0, id) AS key")
    assert not joins.find_hot_keys(df, ["key"])
    with configured(spark, {"spark.sql.shuffle.partitions": "1000"}):
        assert list(joins.find_hot_keys(df, ["key"]).values()) == [16]


@pytest.mark.parametrize("lines", [1, 40])
def test_fan_out_join_distributes_right_side_hot_key(spark, lines):
    sales_df = spark.range(6_000).selectExpr(
        "id AS line", f"if(id < {lines}, 0, nullif(id, 99)) AS isbn"
    )
    catalog_df = spark.range(6_000).selectExpr(
        "id AS entry", "if(id % 3 = 0, 0, id) AS isbn"
    )
    with configured(
        spark, FORCE_SHUFFLE_CONFIG | {"spark.sql.shuffle.partitions": "32"}
    ):
        joined_df = joins.fan_out_join(sales_df, catalog_df, ["isbn"])
        actual = collect_tuples(joined_df.withColumn("task", F.spark_partition_id()))
    assert Counter(row[:-1] for row in actual) == Counter(
        collect_tuples(sales_df.join(catalog_df, "isbn", "left"))
    )
    assert max(Counter(row[-1] for row in actual).values()) < len(actual) / 10


def test_lookup_join_supports_aqe_skew_optimization(spark, lookup):
    df = spark.range(60_000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 7, id) AS key", "md5(string(id))"
    )
    skew_config = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with configured(spark, FORCE_SHUFFLE_CONFIG | skew_config):
        assert "skew=true" in get_final_plan(joins.lookup_join(df, lookup, ["key"]))


def test_rejects_join_types_that_would_duplicate_unmatched_lookup_rows(skewed, lookup):
    with pytest.raises(ValueError, match="how must be"):
        joins.lookup_join(skewed, lookup, ["key"], "full")


def test_first_per_key_keeps_first_row_with_null_value(spark):
    rows = [(5, "a", 1), (2, "a", None), (1, None, 3), (9, "b", 4)]
    deduplicated_df = joins.first_per_key(
        literal_rows(spark, rows, "row_ord int, k string, v int"), "k", ["v"]
    )
    assert dict(collect_tuples(deduplicated_df)) == {"a": None, "b": 4}


@pytest.mark.parametrize("size", [1, 2, 3, 21, 101, 5000])
def test_exact_statistics_match_numpy(spark, size):
    rng = random.Random(size)
    samplers = {
        "spread": lambda: rng.lognormvariate(0, 6) * rng.choice([-1, 1]),
        "tied": lambda: float(rng.choice([0, 0, 0, 1, 7])),
        "narrow": lambda: 1e6 + rng.random() * 50,
    }
    columns = {
        name: [sampler() for _ in range(size)] for name, sampler in samplers.items()
    }
    rows = [*zip(*columns.values()), (None, None, None)]
    df = literal_rows(
        spark, rows, "spread double, tied double, narrow double"
    ).repartition(5)
    for row in statistics.describe_measures(df, list(samplers)).collect():
        samples = columns[row.measure]
        percentiles = np.percentile(samples, [0, *statistics.PERCENTS, 100])
        assert (row.n, row.mean, *row[5:]) == pytest.approx(
            (size, np.mean(samples), *percentiles), 1e-9
        )
        assert row.stddev == (
            pytest.approx(np.std(samples, ddof=1), 1e-9) if size > 1 else None
        )


def test_describe_measures_includes_empty_scopes(spark):
    stats_df = statistics.describe_measures(
        spark.range(3), ["id"], [50], {"none": F.lit(False)}
    )
    assert sorted(collect_tuples(stats_df, "scope", "n", "p50")) == [
        ("all", 3, 1),
        ("none", 0, None),
    ]


def test_column_profile(spark):
    df = literal_rows(spark, [(1, ""), (None, "x"), (None, None)], "a bigint, b string")
    assert collect_tuples(statistics.column_profile(df)) == [
        ("a", "bigint", 3, 1),
        ("b", "string", 3, 2),
    ]


def test_running_total_accumulates_across_range_partitions_and_ties(spark):
    df = spark.range(3000, numPartitions=4).selectExpr(
        "id", "if(id % 2 = 0, 5, id % 11) AS n"
    )
    with configured(spark, FORCE_SHUFFLE_CONFIG):
        ranked_df = running_total(df, [F.desc("n"), "id"], "n")
    sorted_rows = sorted(collect_tuples(df), key=lambda row: (-row[1], row[0]))
    prefix_sums = list(accumulate(n for _, n in sorted_rows))
    expected = [
        (*row, i + 1, prefix_sums[i], prefix_sums[-1])
        for i, row in enumerate(sorted_rows)
    ]
    assert collect_tuples(ranked_df.orderBy("rank")) == expected


def test_ordered_ids_follow_sort_order_across_partitions(spark):
    df = spark.range(2000, numPartitions=4).selectExpr("md5(string(id)) AS name")
    with configured(spark, FORCE_SHUFFLE_CONFIG):
        ids = values(
            materialize(add_ordered_id(df, ["name"], "n")).orderBy("name"), "n"
        )
    assert ids == sorted(set(ids)) and len(ids) == 2000


def test_top_k_sorts_nulls_last_and_breaks_ties(spark):
    df = literal_rows(
        spark, [("d", None), ("c", 1), ("b", -1), ("a", 1)], "name string, n int"
    )
    assert collect_tuples(
        reshape.get_top_k(df, 9, "n", "name"), "rank", "name"
    ) == list(enumerate("acbd", 1))
    assert values(reshape.get_top_k(df, 1, "n", "name"), "name") == ["a"]


def test_fill_series_includes_keys_with_no_points_in_range(spark):
    df = literal_rows(
        spark, [("a", 2, 5), ("a", 2, 1), ("b", 9, 1)], "k string, x int, n int"
    )
    filled_df = reshape.fill_series(df, ["k"], "x", F.lit([1, 2]), ["n"])
    assert sorted(collect_tuples(filled_df)) == [
        ("a", 1, 0),
        ("a", 2, 6),
        ("b", 1, 0),
        ("b", 2, 0),
    ]


@pytest.mark.parametrize("edges_per_batch", [7, 10_000])
def test_connected_components_of_chains_stars_and_pairs(spark, edges_per_batch):
    rng = random.Random(3)
    nodes = rng.sample(range(-(10**12), 10**12), 600)
    chain = nodes[:300]
    star = nodes[300:500]
    pair_nodes = nodes[500:]
    pairs = list(zip(pair_nodes[::2], pair_nodes[1::2]))
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *pairs,
        *pairs,
    ]
    batch_config = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": str(edges_per_batch)
    }
    with configured(spark, FORCE_SHUFFLE_CONFIG | batch_config):
        labels_df = connected_components(
            literal_rows(spark, edges, "a bigint, b bigint")
        )
    components = values(
        labels_df.groupBy("component").agg(F.collect_list("node").alias("nodes")),
        "nodes",
    )
    assert sorted(map(sorted, components)) == sorted(map(sorted, [chain, star, *pairs]))


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_costs, costs = costs, [i]
        for j, y in enumerate(b, 1):
            costs.append(
                min(prev_costs[j] + 1, costs[-1] + 1, prev_costs[j - 1] + (x != y))
            )
    return costs[-1]


@pytest.mark.parametrize(("max_distance", "crowd"), [(2, 1000), (2, 3), (1, 1)])
def test_fuzzy_matches_equal_brute_force_results(spark, max_distance, crowd):
    rng = random.Random(max_distance)

    def generate_text_rows():
        noise = ["".join(rng.choices("abé", k=rng.randint(0, 7))) for _ in range(120)]
        series_titles = [f"volume{rng.randrange(2000)}ofit" for _ in range(120)]
        return [(rng.randint(1, 2), text) for text in noise + series_titles]

    probes = generate_text_rows()
    targets = generate_text_rows()
    expected = [
        dict(shelf=probe_key, probe=probe, target=target, distance=distance)
        for (probe_key, probe), (target_key, target) in product(
            set(probes), set(targets)
        )
        if probe_key == target_key
        and (distance := edit_distance(probe, target)) <= max_distance
    ]
    input_dfs = [
        literal_rows(spark, [*rows, (1, None)], "shelf int, text string")
        for rows in (probes, targets)
    ]
    assert_same_rows(
        find_fuzzy_matches(*input_dfs, max_distance, ["shelf"], crowd), expected
    )


def test_heavy_hitters_stay_within_error_bound_when_sketch_capacity_is_exceeded(spark):
    df = spark.range(200_000, numPartitions=3).selectExpr(
        "string(id % 2) AS year",
        "string(bigint(pow(pmod(hash(id), 100000) / 100000, 6) * 50000)) AS item",
        "1 + id % 5 AS units",
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "200"}):
        actual = collect_tuples(
            heavy_hitters(df, "year", "item", "units", share=0.01, error=0.004)
        )
    estimates = {
        (year, item): (estimate, total) for year, item, estimate, total in actual
    }
    totals = dict(collect_tuples(df.groupBy("year").sum("units")))
    undercount_ratios = []
    for year, item, units in collect_tuples(df.groupBy("year", "item").sum("units")):
        if (year, item) in estimates:
            estimate, total = estimates.pop((year, item))
            assert total == totals[year] and units >= 0.006 * total
            undercount_ratios.append((units - estimate) / total)
        else:
            assert units < 0.01 * totals[year]
    assert not estimates
    assert 0 < min(undercount_ratios) <= max(undercount_ratios) <= 0.004


def test_lookup_join_handles_struct_hot_key_with_mismatched_nullability(spark):
    df = spark.range(100).selectExpr(
        "id", "struct(if(id < 90, 0, id) AS number) AS key"
    )
    lookup_df = spark.range(1).selectExpr("struct(nullif(id, 9) AS number) AS key")
    hot_keys = joins.find_hot_keys(df, ["key"])
    assert (
        hot_keys
        and joins.lookup_join(df, lookup_df, ["key"], "inner", hot_keys, ["id"]).count()
        == 90
    )
