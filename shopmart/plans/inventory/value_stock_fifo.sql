WITH movements AS (
    SELECT DISTINCT *, movement_type = 'receipt' AND quantity > 0 AS is_lot,
        coalesce(unit_cost, 0)::DECIMAL(24, 2) AS price
    FROM stock_movements
),
months AS (
    SELECT product_id, date_trunc('month', moved_on)::DATE AS month_start,
        sum(sum(quantity)) OVER so_far AS balance,
        greatest(-sum(sum(if(is_lot, 0, quantity))) OVER so_far, 0) AS consumed,
        sum(if(is_lot, quantity * price, 0)) AS bought
    FROM movements
    GROUP BY product_id, month_start
    WINDOW so_far AS (PARTITION BY product_id ORDER BY month_start)
),
lots AS (
    SELECT *, sum(quantity) OVER (PARTITION BY product_id ORDER BY moved_on, movement_id) AS reached
    FROM movements
    WHERE is_lot
),
remains AS (
    SELECT product_id, month_start, unit_cost, price, last_day(month_start) - moved_on AS age,
        least(greatest(reached - consumed, 0), quantity)::INT AS units
    FROM months JOIN lots USING (product_id)
    WHERE age >= 0
),
closed AS (
    SELECT product_id, month_start, balance, bought, coalesce(sum(units), 0) AS left_over,
        sum(if(unit_cost IS NULL, coalesce(units, 0), 0)) AS uncosted,
        coalesce(sum(units * price), 0) AS worth, sum(if(age > 180, units * price, 0)) AS aged
    FROM months LEFT JOIN remains USING (product_id, month_start)
    GROUP BY product_id, month_start, balance, bought
)
SELECT product_id, month_start, left_over::BIGINT AS closing_units,
    uncosted::BIGINT AS uncosted_units, (balance - left_over)::BIGINT AS unmatched_units,
    worth::DOUBLE AS closing_value, aged::DOUBLE AS aged_value,
    (lag(worth, 1, 0) OVER (PARTITION BY product_id ORDER BY month_start) + bought - worth)::DOUBLE
        AS consumed_cost
FROM closed
