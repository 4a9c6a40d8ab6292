SELECT s_suppkey AS supplier_key, s_name AS name,
    coalesce(n_name, 'Unknown') AS nation, coalesce(r_name, 'Unknown') AS region
FROM supplier LEFT JOIN geography ON s_nationkey = n_nationkey
WHERE s_suppkey <> -1
UNION ALL
SELECT -1, 'Unknown', 'Unknown', 'Unknown'
