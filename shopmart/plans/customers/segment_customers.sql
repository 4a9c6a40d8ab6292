-- A quintile's cut lies below a value if that fifth of the customers lies strictly below it.
WITH measures AS (
    SELECT customer_id, (DATE '2024-12-01' - max(order_date))::INT AS recency_days,
        count(DISTINCT order_id) AS frequency, sum(net) AS spent
    FROM sales
    WHERE customer_id IS NOT NULL AND order_date < DATE '2024-12-01'
    GROUP BY customer_id
)
SELECT customer_id, recency_days, frequency, spent::DOUBLE AS monetary,
    (5 - 5 * (rank() OVER (ORDER BY recency_days) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER ())::INT AS m_score,
    concat(r_score, f_score, m_score) AS rfm_cell
FROM measures
