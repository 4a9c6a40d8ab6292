SELECT c_custkey AS customer_key, c_name AS name, c_mktsegment AS segment,
    coalesce(n_name, 'Unknown') AS nation, coalesce(r_name, 'Unknown') AS region
FROM customer LEFT JOIN geography ON c_nationkey = n_nationkey
WHERE c_custkey <> -1
UNION ALL
SELECT -1, 'Unknown', 'Unknown', 'Unknown', 'Unknown'
