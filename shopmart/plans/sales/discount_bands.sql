WITH bands (band_no, low, high) AS (
    VALUES (0, NULL, NULL), (1, 0, 0.01), (2, 0.01, 0.10), (3, 0.10, 0.20), (4, 0.20, 0.50),
        (5, 0.50, 1.01)
),
banded AS (
    SELECT lines.*, coalesce(band_no, 0) AS band_no
    FROM lines
    LEFT JOIN bands ON coalesce(discount_rate, 0) >= low AND coalesce(discount_rate, 0) < high
)
SELECT band_no, low::DOUBLE AS band_low, high::DOUBLE AS band_high, count(line_id) AS line_count,
    coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(net), 0)::DOUBLE AS net_sales,
    coalesce(sum(gross_amount - net), 0)::DOUBLE AS discount_given
FROM bands LEFT JOIN banded USING (band_no)
GROUP BY ALL
