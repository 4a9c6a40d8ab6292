WITH measures AS (
    SELECT as_of, customer_id, as_of - max(order_date) AS recency_days,
        count(DISTINCT order_id) AS frequency
    FROM (SELECT *, unnest([DATE '2024-06-01', DATE '2024-12-01']) AS as_of FROM sales)
    WHERE customer_id IS NOT NULL AND order_date < as_of
    GROUP BY as_of, customer_id
),
segments AS (
    SELECT as_of, customer_id, count(*) OVER (PARTITION BY as_of) AS everyone,
        5 - 5 * (rank() OVER (PARTITION BY as_of ORDER BY recency_days) - 1) // everyone AS r,
        1 + 5 * (rank() OVER (PARTITION BY as_of ORDER BY frequency) - 1) // everyone AS f,
        CASE WHEN r >= 4 AND f >= 4 THEN 'champion' WHEN r >= 3 AND f >= 3 THEN 'loyal'
            WHEN r >= 3 THEN 'promising' WHEN f >= 3 THEN 'at_risk' ELSE 'dormant' END AS segment
    FROM measures
),
moves AS (
    SELECT coalesce(earlier.segment, 'new') AS from_segment, later.segment AS to_segment,
        count(*) AS customers
    FROM (SELECT * FROM segments WHERE as_of = DATE '2024-12-01') later
    LEFT JOIN (SELECT * FROM segments WHERE as_of = DATE '2024-06-01') earlier USING (customer_id)
    GROUP BY ALL
)
SELECT *, customers / sum(customers) OVER (PARTITION BY from_segment) AS share_of_segment
FROM moves
