"""Test operators against plain Python on skewed data, where one key holds at least a third of the rows."""

import random
from collections import Counter
from math import ceil

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.support import sort_rows, collect_sorted_rows
from tillmart.operators.constraints import ConstraintViolation, audit, require_valid
from tillmart.operators.keys import assign_keys
from tillmart.operators.lookup import lookup
from tillmart.operators.merge import find_changed_rows
from tillmart.operators.quantiles import compute_quantile_bounds
from tillmart.operators.running import add_running_totals
from tillmart.operators.series import fill_gaps
from tillmart.operators.subtotals import cube, rollup
from tillmart.schema import Table


def max_partition_share(df) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = [
        count for _, count in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_block_comparison_finds_changed_rows_including_swapped_nulls(spark, many_tasks):
    existing_df = spark.range(5000).selectExpr(
        "id", "IF(id % 2 = 0, 'x', NULL) AS a", "string(NULL) AS b", "-id AS key"
    )
    changes = [(4, None, "x"), (7, "y", None), (5000, None, None)]
    unchanged_df = existing_df.drop("key").filter("id NOT IN (4, 7, 9)")
    assert (
        collect_sorted_rows(
            find_changed_rows(
                unchanged_df.union(spark.createDataFrame(changes, unchanged_df.schema)),
                existing_df,
            )
        )
        == changes
    )
    assert find_changed_rows(existing_df.drop("key"), existing_df).collect() == []


def test_keys_are_gapless_across_uneven_and_empty_partitions(spark):
    keyed_df, last_key = assign_keys(
        spark.range(0, 900, numPartitions=9).filter("id % 7 = 0 AND id > 250"), "key"
    )
    assert last_key == 93
    assert collect_sorted_rows(keyed_df, "key") == [(key,) for key in range(1, 94)]
    assert collect_sorted_rows(keyed_df) == collect_sorted_rows(keyed_df.repartition(3))


def test_keys_are_gapless_with_task_retries_and_nondeterministic_row_order(spark):
    def reorder_and_fail_first_attempt(rows):
        rows = list(rows)
        yield from random.sample(rows, len(rows))
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("the executor is lost")

    df = (
        spark.range(0, 900, numPartitions=3)
        .rdd.mapPartitions(reorder_and_fail_first_attempt)
        .toDF("id bigint")
    )
    keyed_df = assign_keys(df, "key").rows
    assert collect_sorted_rows(keyed_df, "key") == [(key + 1,) for key in range(900)]
    assert collect_sorted_rows(keyed_df, "id") == [(row_id,) for row_id in range(900)]
    assert collect_sorted_rows(keyed_df) == collect_sorted_rows(keyed_df.repartition(2))


def test_existing_keys_are_preserved_and_new_keys_start_after_offset(spark):
    df = spark.range(0, 10, numPartitions=3).selectExpr(
        "id", "IF(id % 2 = 0, id, NULL) AS key"
    )
    keyed_df, last_key = assign_keys(df, "key", after=100)
    keys = dict(collect_sorted_rows(keyed_df, "id", "key"))
    assert [keys[row_id] for row_id in range(0, 10, 2)] == [0, 2, 4, 6, 8]
    assert (sorted(keys[row_id] for row_id in range(1, 10, 2)), last_key) == (
        [101, 102, 103, 104, 105],
        105,
    )
    assert assign_keys(df.limit(0), "key", after=100).last == 100


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(spark, many_tasks, how):
    # Three hot keys: one matched in the lookup table, one unmatched, and null.
    key_expr = "CASE id % 4 WHEN 0 THEN 2 WHEN 1 THEN 3 WHEN 2 THEN NULL ELSE int(id DIV 4) END AS key"
    df = spark.range(0, 200, numPartitions=5).selectExpr("id", key_expr)
    lookup_df = spark.range(0, 100, 2).selectExpr("id AS key", "-id AS value")
    assert collect_sorted_rows(
        lookup(df, lookup_df, "key", how)
    ) == collect_sorted_rows(df.join(lookup_df, "key", how))


@pytest.mark.parametrize(
    ("partitions", "other"),
    [(48, "0"), (1, "id")],
    ids=["copies of one row", "one input task"],
)
def test_lookup_spreads_hot_key_across_partitions(spark, settings, partitions, other):
    settings(
        {
            "spark.sql.shuffle.partitions": "12",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    skewed_df = spark.range(0, 60_000, numPartitions=partitions).selectExpr(
        "IF(id % 3 = 0, 7, id) AS key", f"{other} AS n"
    )
    lookup_df = spark.range(60_000).toDF("key")
    assert max_partition_share(skewed_df.join(lookup_df, "key")) > 1 / 3
    assert max_partition_share(lookup(skewed_df, lookup_df, "key")) < 1 / 7


def test_lookup_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        lookup(spark.range(1), spark.range(1), "id", "full")


def test_running_totals_carry_across_partitions(spark, many_tasks):
    rng = random.Random(2)
    groups = ["hot"] * 6 + [None] * 4 + ["a", "z"]
    rows = [
        (rng.choice(groups), position, rng.randint(-9, 9)) for position in range(300)
    ]
    expected = []
    sums = Counter()
    counts = Counter()
    last_positions = {}
    for group, position, value in rows:
        sums[group] += value
        counts[group] += 1
        expected.append(
            (
                group,
                position,
                value,
                counts[group],
                sums[group],
                last_positions.get(group),
            )
        )
        last_positions[group] = position

    unordered_df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "grouped string, place int, value int"
    )
    sum_exprs = {"n": lit(1), "sum": col("value")}
    result_df = add_running_totals(
        unordered_df,
        group_by=["grouped"],
        order_by=["place"],
        sums=sum_exprs,
        previous="before",
    )
    assert collect_sorted_rows(result_df) == sort_rows(expected)


def test_quantile_bounds_are_exact(spark, many_tasks):
    measures = {"spread": lambda n: n * n % 101, "tied": lambda n: n % 3 * (n % 2)}
    bounds = compute_quantile_bounds(
        spark.range(203),
        {name: measure_fn(col("id")) for name, measure_fn in measures.items()},
        5,
    )
    for name, measure_fn in measures.items():
        values = sorted(map(measure_fn, range(203)))
        assert bounds[name] == [
            values[ceil(203 * quintile / 5) - 1] for quintile in range(1, 5)
        ]


def test_fill_gaps_covers_combined_range_of_all_series(spark):
    totals_df = spark.createDataFrame(
        [("a", 1, 5), ("a", 4, 6), (None, 2, 7)], "series string, step int, value int"
    )
    values = [
        value
        for _, _, value in collect_sorted_rows(fill_gaps(totals_df, ["series"], "step"))
    ]
    assert values == [5, 0, 0, 6, 0, 7, 0, 0]


def test_subtotals_distinguish_nulls_from_grouping_levels_and_always_include_grand_total(
    spark,
):
    totals_df = spark.createDataFrame(
        [("x", None, 1), ("x", "y", 2)], "a string, b string, n bigint"
    )
    expected = [
        ("x", "y", 0, 2),
        ("x", None, 0, 1),
        ("x", None, 1, 3),
        (None, None, 3, 3),
    ]
    assert collect_sorted_rows(rollup(totals_df, ["a", "b"], ["n"])) == expected
    assert collect_sorted_rows(cube(totals_df, ["a", "b"], ["n"])) == sort_rows(
        [*expected, (None, "y", 2, 2), (None, None, 2, 1)]
    )
    assert collect_sorted_rows(cube(totals_df.limit(0), ["a", "b"], ["n"])) == [
        (None, None, 3, None)
    ]


PARENT = Table(
    "parent", {"id": "bigint", "name": "string"}, key="id", business_key="name"
)
CHILD = Table(
    "child",
    {"child_id": "int", "parent_id": "bigint", "twice": "int"},
    key="child_id",
    parents={"parent_id": PARENT},
    computed={"twice": "child_id * 2"},
)


def make_reader(spark, parent_rows: list[tuple], child_rows: list[tuple]):
    return {
        PARENT: spark.createDataFrame(parent_rows, PARENT.ddl),
        CHILD: spark.createDataFrame(child_rows, CHILD.ddl),
    }.get


def test_audit_counts_all_violation_types(spark, many_tasks):
    parent_rows = [
        (1, "a"),
        (1, "a"),
        (1, "A"),
        (65, "a "),
        (-63, None),
        (-63, None),
        (None, ""),
    ]
    child_rows = [(1, 1, 2), (2, 9, 5), (3, 9, None), (4, None, 8)]
    audit_df = audit(make_reader(spark, parent_rows, child_rows), [PARENT, CHILD])
    assert {row[:3]: row[3] for row in collect_sorted_rows(audit_df)} == {
        ("parent", "unique", "id"): 3,
        ("parent", "unique", "name"): 1,
        ("parent", "not_null", "id"): 1,
        ("parent", "not_null", "name"): 2,
        ("child", "unique", "child_id"): 0,
        ("child", "not_null", "child_id"): 0,
        ("child", "foreign_key", "parent_id"): 2,
        ("child", "computed", "twice"): 2,
    }


def test_sequential_keys_and_their_foreign_keys_must_be_in_range(spark):
    require_valid(
        make_reader(spark, [(1, "a"), (2, "b")], [(1, 2, 2)]),
        [PARENT, CHILD],
        numbered={PARENT: 2},
    )
    with pytest.raises(ConstraintViolation) as exc_info:
        require_valid(
            make_reader(spark, [(1, "a"), (3, "b")], [(1, 0, 2)]),
            [PARENT, CHILD],
            numbered={PARENT: 2},
        )
    assert set(str(exc_info.value).split("; ")) == {
        "parent.id: 1 fail numbered",
        "child.parent_id: 1 fail foreign_key",
    }
