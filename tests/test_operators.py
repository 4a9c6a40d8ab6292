"""Test operators against brute-force results, at sizes that trigger their large-group code paths."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import accumulate, combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shopmart.operators.allocation import allocate
from shopmart.operators.baskets import association_rules, find_frequent_pairs
from shopmart.operators.dimensions import resolve_foreign_key
from shopmart.operators.graph import (
    build_ancestor_paths,
    connected_components,
    count_distinct_per_subtree,
)
from shopmart.operators.history import apply_scd1
from shopmart.operators.joins import find_hot_keys
from shopmart.operators.ordering import with_running_sums, with_next_value
from shopmart.operators.quantiles import exact_quantiles
from shopmart.operators.similarity import find_near_duplicates
from shopmart.operators.skew import join_salted_lookups
from shopmart.operators.star import StarSchema, query_star
from tests.comparing import assert_rows
from tests.extracts import make_df
from tests.inspecting import max_task_shuffle_rows, rows_shuffled


@pytest.fixture
def dice():
    return random.Random(11)


def test_running_sums_accumulate_across_range_partitions(spark, dice):
    values = [dice.choice([None, -3, 0, 5]) for _ in range(20_000)]
    df = make_df(spark, "id bigint, value int", enumerate(values))
    result = with_running_sums(
        df, [F.desc("id")], {"place": F.lit(1), "sum": F.col("value")}
    )
    expected = enumerate(accumulate(value or 0 for value in reversed(values)), start=1)
    assert_rows(result.select("place", "sum"), expected)


def test_running_sums_reset_per_group_across_range_partitions(spark, dice, many_tasks):
    groups = [*[50] * 100, *[None] * 40, *range(100)]
    rows = [(dice.choice(groups), n, dice.choice([None, -3, 5])) for n in range(2000)]
    df = make_df(spark, "key int, id int, value int", rows)
    expected_sum = F.zeroifnull(
        F.sum("value").over(Window.partitionBy("key").orderBy("id"))
    )
    result = with_running_sums(df, ["id"], {"sum": F.col("value")}, by=["key"])
    assert_rows(result, df.select("*", expected_sum))


def test_next_value_matches_lead_across_range_partitions(spark, dice, many_tasks):
    start = datetime(2024, 3, 10)
    rows = [
        (
            dice.choice([1, 1, 2, None]),
            start + timedelta(minutes=dice.randrange(0, 3000, 10)),
            n,
        )
        for n in range(500)
    ]
    events = make_df(spark, "key int, at timestamp_ntz, id int", rows)
    value = F.nullif(F.col("id") % 7, F.lit(0))
    expected_next = F.lead(value).over(Window.partitionBy("key").orderBy("at", "id"))
    assert_rows(
        with_next_value(events, "key", ["at", "id"], value, "next"),
        events.select("*", expected_next),
    )


@pytest.mark.parametrize(
    ("interpolate", "method"), [(True, "linear"), (False, "inverted_cdf")]
)
def test_exact_quantiles(spark, dice, interpolate, method):
    groups = {
        "spread": [dice.randint(-(10**9), 10**9) for _ in range(1001)],
        "one bin": [10**9 + dice.randint(0, 50) for _ in range(400)],
        "ties": [0] * 30 + [1] * 10,
        None: [7],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    probabilities = {"low": 0.0, "quarter": 0.25, "upper": 0.75, "high": 1.0}
    values = make_df(spark, "name string, value bigint", rows)
    assert_rows(
        exact_quantiles(values, ["name"], "value", probabilities, interpolate),
        [
            (
                name,
                *np.quantile(
                    numbers, [*probabilities.values()], method=method
                ).tolist(),
            )
            for name, numbers in groups.items()
        ],
    )


@pytest.mark.parametrize("rows_per_task", [1000, 2])
def test_allocation_is_identical_with_and_without_hot_keys(
    spark, rows_per_task, many_tasks
):
    cases = [
        ("1.00", [1, 1, 1], ["0.34", "0.33", "0.33"]),
        ("-1.00", [0, None, -4], ["-0.34", "-0.33", "-0.33"]),
        ("0.10", [1, 2, 4, -9], ["0.01", "0.03", "0.06", "0"]),
        (
            "9999999999999999.99",
            [10**15] * 2,
            ["5000000000000000", "4999999999999999.99"],
        ),
        (None, [3], ["0"]),
    ]
    fees = [(key, fee and Decimal(fee)) for key, (fee, _, _) in enumerate(cases)]
    weights = [
        (key, *part) for key, case in enumerate(cases) for part in enumerate(case[1])
    ]
    fees_df = make_df(spark, "key int, fee decimal(18,2)", fees)
    weights_df = make_df(spark, "key int, no int, weight decimal(18,2)", weights)
    hot_keys = find_hot_keys(weights_df, ["key"], rows_per_task)
    assert_rows(
        allocate(fees_df, weights_df, "key", "fee", "weight", "no", hot_keys).drop(
            "weight"
        ),
        [
            (key, line_no, Decimal(x))
            for key, case in enumerate(cases)
            for line_no, x in enumerate(case[2])
        ],
    )


def test_salted_join_reduces_skew_and_matches_unsalted_join(
    spark, dice, configure, many_tasks
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    row_id = F.col("id")
    key = F.when(row_id < 100_000, 7).when(row_id >= 200_000, row_id % 3000)
    df = spark.range(210_000).select(row_id, key.alias("key"))
    lookup = make_df(
        spark, "key int, value double", [(n, dice.random()) for n in range(2000)]
    )
    joined = join_salted_lookups(df, {"key": lookup}, "id")
    expected = df.join(lookup, "key", "left")
    assert_rows(
        joined.groupBy("key", "value").count(), expected.groupBy("key", "value").count()
    )
    assert max_task_shuffle_rows(spark, lambda: joined) < 70_000


def test_connected_components_handles_long_chains_and_hubs(spark, dice):
    nodes = dice.sample(range(-500, 500), 500)
    chain = nodes[:200]
    hub = nodes[200:498]
    pair = nodes[498:]
    edges = [*pairwise(chain), *[(max(hub), node) for node in hub], pair, pair[::-1]]
    assert_rows(
        connected_components(make_df(spark, "a bigint, b bigint", edges)),
        [
            (node, min(component))
            for component in (chain, hub, pair)
            for node in component
            if node > min(component)
        ],
    )


def test_ancestor_paths_stop_at_cycle_in_deep_hierarchy(spark):
    nodes = make_df(
        spark, "id int, parent int", [(0, 2), *[(n, n - 1) for n in range(1, 130)]]
    )
    paths = dict(
        build_ancestor_paths(nodes, "id", "parent").select("id", "path.id").collect()
    )
    assert paths[129] == list(range(129, -1, -1))
    assert paths[1] == [1, 0, 2]


def test_subtree_distinct_counts_handle_boundary_node_ids(spark, dice):
    nodes = [-(2**63), -65, -1, 0, 1, 63, 64, 2**63 - 1]
    ancestors = {node: {node, *dice.sample(nodes, 2)} for node in nodes}
    rows = [(dice.randrange(40), dice.choice([*nodes, 5, None])) for _ in range(100)]
    edges = [(node, ancestor) for node in nodes for ancestor in ancestors[node]]
    distinct_pairs = {
        (key, ancestor) for key, node in rows for ancestor in ancestors.get(node, ())
    }
    closure = make_df(spark, "node long, ancestor long", edges)
    assert_rows(
        count_distinct_per_subtree(
            make_df(spark, "key int, node long", rows), closure, "node", "key"
        ),
        Counter(ancestor for _, ancestor in distinct_pairs).items(),
    )


@pytest.mark.parametrize("min_count", [1, 3])
@pytest.mark.parametrize("medium_baskets", [0, 80])
def test_frequent_pair_counts_are_exact_for_chunked_baskets(
    spark, dice, min_count, medium_baskets
):
    sizes = [60, 50, 40, 30] + [1, 2, 3, 5] * 20 + [9] * medium_baskets
    baskets = [dice.sample(range(60), size) for size in sizes]
    rows = [
        (basket_id, item)
        for basket_id, items in enumerate(baskets)
        for item in [*items, items[0], None]
    ]
    counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    pairs = find_frequent_pairs(
        make_df(spark, "no int, item int", rows), "no", "item", min_count, 8
    )
    assert_rows(
        pairs.select("item_a", "item_b", "baskets"),
        [(*pair, count) for pair, count in counts.items() if count >= min_count],
    )


def test_association_rules_include_itemset_at_exact_min_support(spark):
    # In floating point, 1% of 700 baskets is slightly more than 7.
    rows = [
        (basket_id, item)
        for basket_id in range(700)
        for item in ([1, 2, 3] if basket_id < 7 else [1])
    ]
    rules = association_rules(
        make_df(spark, "no int, item int", rows), "no", "item", 0.01, 0.5
    )
    expected = [
        ([2], 1),
        ([2], 3),
        ([3], 1),
        ([3], 2),
        ([1, 2], 3),
        ([1, 3], 2),
        ([2, 3], 1),
    ]
    assert_rows(rules.select("antecedent", "consequent"), expected)


def edit_distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a) + len(b)
    if a[0] == b[0]:
        return edit_distance(a[1:], b[1:])
    return 1 + min(
        edit_distance(a[1:], b), edit_distance(a, b[1:]), edit_distance(a[1:], b[1:])
    )


def test_finds_each_near_duplicate_pair_exactly_once(spark, dice):
    texts = [
        "".join(dice.choices("ab😀", k=dice.randint(1, 5))) for _ in range(120)
    ] + ["ab"] * 30
    blocks = defaultdict(list)
    for key, text in enumerate(texts):
        blocks[dice.choice("XY")].append((key, text))
    rows = [
        (key, block, text) for block, members in blocks.items() for key, text in members
    ]
    expected = [
        (left_id, right_id, block, distance)
        for block, members in blocks.items()
        for (left_id, a), (right_id, b) in combinations(members, 2)
        if (distance := edit_distance(a, b)) <= 1
    ]
    rows_with_nulls = [(-1, None, "a"), (-2, "X", None)]
    names = make_df(spark, "id int, land string, name string", rows + rows_with_nulls)
    assert_rows(
        find_near_duplicates(names, "id", "land", "name", chunk_size=4), expected
    )


def test_scd1_ignores_stale_updates(spark):
    schema = "id int, segment string, day date"
    may, june = date(2024, 5, 1), date(2024, 6, 1)
    dimension = make_df(spark, schema, [(1, "new", june), (2, "first", None)])
    changes = make_df(
        spark, schema, [(1, "old", may), (2, None, may), (3, "added", may)]
    )
    assert_rows(
        apply_scd1(dimension, changes, ["id"], ["day"]),
        [(1, "new", june), (2, None, may), (3, "added", may)],
    )


def test_star_query_filters_by_values_nulls_and_predicates(spark):
    star = StarSchema(
        fact=make_df(spark, "key int, n int", [(1, 1), (2, 10), (3, 100), (3, -1)]),
        dimensions={
            "key": make_df(spark, "key int, colour string", [(1, "red"), (2, "blue")])
        },
        measures={"sum": F.sum("n")},
    )
    filters = {"colour": ["red", None], "n": lambda n: n > 0}
    assert_rows(
        query_star(star, ["colour"], ["sum"], filters), [("red", 1), (None, 100)]
    )
    with pytest.raises(ValueError, match="shade"):
        query_star(star, ["shade"], ["sum"])


@pytest.mark.parametrize(
    ("broadcast_rows", "is_shuffled"), [(500, False), (50, False), (5, True)]
)
def test_resolve_foreign_key_shuffles_fact_only_when_orphans_exceed_broadcast_limit(
    spark, configure, monkeypatch, broadcast_rows, is_shuffled
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("shopmart.operators.joins.BROADCAST_ROWS", broadcast_rows)
    rows = [(n, n % 110 if n % 7 else None) for n in range(20_000)]
    fact = make_df(spark, "id long, key long", rows)
    dimension = spark.range(100).toDF("key")
    expected = [(n, key if key in range(100) else -1) for n, key in rows]
    assert (
        sorted(resolve_foreign_key(fact, dimension, "key", "id").collect()) == expected
    )
    shuffled_rows = rows_shuffled(
        spark, lambda: resolve_foreign_key(fact, dimension, "key", "id")
    )
    assert (shuffled_rows > len(rows) / 10) == is_shuffled
