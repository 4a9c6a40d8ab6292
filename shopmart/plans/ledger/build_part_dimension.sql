SELECT p_partkey AS product_key, p_name AS name, p_brand AS brand, p_type AS category,
    p_size AS size, try_cast(p_retailprice::TEXT AS DECIMAL(18, 2)) AS list_price
FROM part
WHERE p_partkey <> -1
UNION ALL
SELECT -1, 'Unknown', 'Unknown', 'Unknown', NULL, NULL
