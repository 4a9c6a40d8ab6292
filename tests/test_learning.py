"""Test the models for out-of-time accuracy, data leakage and edge-case handling."""

import math
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np

from shopmart.plans.learning.clusters import cluster_customers
from shopmart.plans.learning.forecast import forecast_demand
from shopmart.plans.learning.lapse import predict_lapse
from shopmart.plans.learning.recommendations import (
    recommend_products,
    build_recommendations,
)
from shopmart.plans.learning.returns import predict_returns
from shopmart.plans.learning.spend import predict_customer_spend
from tests.comparing import assert_rows, connect_duckdb
from tests.extracts import make_df, line, make_order

MIDYEAR = datetime(2024, 7, 1)


def roc_auc(labels, scores) -> float:
    labels = np.array(labels)
    scores = np.array(scores)
    negatives = np.sort(scores[~labels])
    positives = scores[labels]
    negatives_below = (
        sum(np.searchsorted(negatives, positives, side) for side in ("left", "right"))
        / 2
    )
    return negatives_below.mean() / len(negatives)


def split_purchases_at_cutoff(source: str) -> tuple[dict, dict]:
    first_purchases = connect_duckdb(source).sql("""
        SELECT customer_id, product_id, min(ordered_at)
        FROM order_lines JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
        WHERE customer_id IS NOT NULL
        GROUP BY ALL""")
    train = defaultdict(set)
    holdout = defaultdict(set)
    for customer, product, first_ordered_at in first_purchases.fetchall():
        (train if first_ordered_at < MIDYEAR else holdout)[customer].add(product)
    return dict(train), dict(holdout)


def test_clusters_are_compact_and_converged(spark, medium_sample):
    rows = np.array(
        cluster_customers(spark, medium_sample).drop("customer_id").collect()
    )
    log_features = np.log1p(rows[:, :3].clip(0))
    labels = rows[:, 3].astype(int)
    points = (log_features - log_features.mean(0)) / log_features.std(0)
    assert set(labels) == set(range(5))
    centroids = np.array(
        [points[labels == cluster_no].mean(0) for cluster_no in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert (squared_distances.argmin(1) == labels).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(points)), labels].sum()
        <= 0.35 * (points**2).sum()
    )


def test_identical_customers_share_cluster_when_k_exceeds_distinct_points(
    spark, deliver
):
    source = deliver(
        shop_orders=[make_order(n, "2024-01-01", customer_id=n) for n in range(6)],
        order_lines=[line(n, n, None, "-5" if n < 3 else "900") for n in range(6)],
    )
    clusters_df = cluster_customers(spark, source).select("customer_id", "cluster_no")
    assert_rows(clusters_df, [(n, n // 3) for n in range(6)])


def test_lapse_predictions_meet_auc_and_calibration_thresholds(spark, medium_sample):
    rows = (
        predict_lapse(spark, medium_sample)
        .select("lapsed", "lapse_probability")
        .collect()
    )
    labels, probabilities = zip(*rows)
    assert roc_auc(labels, probabilities) >= 0.85
    assert abs(np.mean(probabilities) - np.mean(labels)) <= 0.1


def test_lapse_predictions_ignore_post_cutoff_orders(
    spark, awkward_shop, awkward_rows, deliver
):
    predictions_df = predict_lapse(spark, awkward_shop)
    expected = connect_duckdb(awkward_shop).sql("""
        SELECT customer_id, count(*) FILTER (day < '2024-07-01') AS earlier,
            DATE '2024-07-01' - max(day) FILTER (day < '2024-07-01'),
            NOT bool_or(day BETWEEN '2024-07-01' AND '2024-12-31')
        FROM (SELECT customer_id, ordered_at::DATE AS day FROM shop_orders)
        WHERE customer_id IS NOT NULL
        GROUP BY customer_id
        HAVING earlier > 0""")
    assert_rows(predictions_df.drop("lapse_probability"), expected.fetchall())
    pre_cutoff_orders = [
        row for row in awkward_rows["shop_orders"] if row["ordered_at"] < MIDYEAR
    ]
    pre_cutoff_predictions_df = predict_lapse(
        spark, deliver(shop_orders=pre_cutoff_orders)
    )
    assert_rows(pre_cutoff_predictions_df.drop("lapsed"), predictions_df.drop("lapsed"))


def test_return_predictions_meet_auc_and_calibration_thresholds(spark, medium_sample):
    rows = predict_returns(spark, medium_sample).dropna().drop("line_id").collect()
    labels, probabilities = zip(*rows)
    assert roc_auc(labels, probabilities) >= 0.70
    assert abs(np.mean(probabilities) - np.mean(labels)) <= 0.03


def test_return_predictions_have_no_target_leakage(
    spark, awkward_shop, awkward_rows, deliver
):
    holdout_ids = {
        row["order_id"]
        for row in awkward_rows["shop_orders"]
        if row["ordered_at"] >= MIDYEAR
    }
    masked_fields = {"is_returned": None, "shipped_on": None}
    lines = [
        row | masked_fields if row["order_id"] in holdout_ids else row
        for row in awkward_rows["order_lines"]
    ]
    predictions_df = predict_returns(spark, awkward_shop).drop("is_returned")
    masked_predictions_df = predict_returns(
        spark, deliver(**awkward_rows | {"order_lines": lines})
    )

    assert_rows(masked_predictions_df.drop("is_returned"), predictions_df)
    line_ids, probabilities = zip(*predictions_df.collect())
    assert sorted(line_ids) == sorted(
        {row["line_id"] for row in lines if row["order_id"] in holdout_ids}
    )
    assert all(0 <= probability <= 1 for probability in probabilities)


def test_recommendations_outperform_popularity_baseline(spark, medium_sample):
    recommended = defaultdict(set)
    for row in recommend_products(spark, medium_sample).collect():
        recommended[row.customer_id].add(row.product_id)
    train, holdout = split_purchases_at_cutoff(medium_sample)
    buyer_counts = Counter(
        product for purchased in train.values() for product in purchased
    )
    ranking = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    returning = train.keys() & holdout.keys()
    baseline = {
        c: set([p for p in ranking if p not in train[c]][:10]) for c in returning
    }

    def count_hits(recommendations):
        return sum(
            bool(recommendations[customer] & holdout[customer])
            for customer in returning
        )

    assert count_hits(recommended) > count_hits(baseline)
    assert sum(recommended[c] != baseline[c] for c in returning) >= len(returning) / 2


def test_recommends_ten_or_all_remaining_unpurchased_products_per_customer(
    spark, awkward_shop
):
    train, _ = split_purchases_at_cutoff(awkward_shop)
    rows = sorted(recommend_products(spark, awkward_shop).collect())
    assert {row.customer_id for row in rows} <= train.keys()
    for customer, purchased in train.items():
        candidates = set().union(*train.values()) - purchased
        recs = [row for row in rows if row.customer_id == customer]
        assert [row.place for row in recs] == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert len({row.product_id for row in recs} & candidates) == len(recs)
        assert [row.score for row in recs] == sorted(
            (row.score for row in recs), reverse=True
        )


def test_recommends_remaining_products_when_customer_purchased_nearly_all(spark):
    common_purchases = [
        (customer, product, product % 2)
        for customer in (1, 2)
        for product in range(2500)
    ]
    rare_purchases = [(3, product, None) for product in (7000, 7001)]
    purchases_df = make_df(
        spark,
        "customer_id long, product_id long, category_id long",
        common_purchases + rare_purchases,
    )
    recommendations_df = build_recommendations(purchases_df, places=10).where(
        "customer_id = 1"
    )
    assert_rows(
        recommendations_df.select("place", "product_id"), [(1, 7000), (2, 7001)]
    )


def test_forecast_outperforms_naive_baseline(spark, medium_sample):
    rows = forecast_demand(spark, medium_sample).collect()
    error = sum(abs(row.forecast_units - row.actual_units) for row in rows)
    assert error < sum(abs(row.baseline_units - row.actual_units) for row in rows)


def test_forecast_ignores_post_cutoff_sales_and_is_non_negative(spark, deliver):
    source = deliver(
        shop_products=[dict(product_id=n, category_id=n or None) for n in range(4)],
        shop_orders=[make_order(1, "2024-11-03 23:59"), make_order(2, "2024-11-04")],
        order_lines=[
            line(n, 1, n, "1", quantity=units) for n, units in enumerate((5, 16, -8))
        ],
    )
    pre_cutoff_forecast_df = forecast_demand(spark, source)
    deliver(order_lines=[line(8, 2, 1, "1", quantity=70), line(9, 2, 3, "1")])
    forecast_df = forecast_demand(spark, source)

    assert_rows(
        forecast_df.drop("actual_units"), pre_cutoff_forecast_df.drop("actual_units")
    )
    rows = sorted(forecast_df.collect())
    assert [row.actual_units for row in rows] == [70] + [0] * 15
    assert [row.baseline_units for row in rows] == [2] * 8 + [-1] * 8
    assert all(
        math.isfinite(row.forecast_units) and row.forecast_units >= 0 for row in rows
    )


def test_predicted_spend_identifies_top_customers_and_approximates_total(
    spark, samples
):
    eval_df = predict_customer_spend(spark, str(samples / "sf0.1")).where(
        "order_count <= 300"
    )
    baseline, actual, predicted = np.array(eval_df.orderBy("customer_id").collect())[
        :, 2:
    ].T

    def top_quintile_share(estimates):
        top_indices = np.argsort(-estimates, kind="stable")[: len(actual) // 5]
        return actual[top_indices].sum() / actual.sum()

    assert top_quintile_share(predicted) > max(top_quintile_share(baseline), 0.78)
    assert abs(predicted - actual).sum() <= 1.1 * abs(baseline - actual).sum()
    assert 0.8 <= predicted.sum() / actual.sum() <= 1.2


def test_predicted_spend_is_finite_and_ignores_post_cutoff_orders(
    spark, deliver, awkward_rows
):
    source = deliver(
        **{name: awkward_rows[name] for name in ("shop_orders", "order_lines")}
    )
    initial_predictions = (
        predict_customer_spend(spark, source).drop("actual_sales").collect()
    )
    assert all(0 <= row.predicted_sales < math.inf for row in initial_predictions)
    deliver(
        shop_orders=[make_order(9000, "2024-07-01")],
        order_lines=[line(9000, 9000, 1, "500")],
    )
    assert_rows(
        predict_customer_spend(spark, source).drop("actual_sales"), initial_predictions
    )
