WITH labelled AS (
    SELECT coalesce(seller.r_name, 'Unknown') AS supplier_region,
        coalesce(buyer.r_name, 'Unknown') AS customer_region,
        CASE WHEN p_partkey IS NULL THEN 'Unknown' ELSE p_type END AS category, net
    FROM ledger_lines
    LEFT JOIN orders ON l_orderkey = o_orderkey
    LEFT JOIN customer ON o_custkey = c_custkey
    LEFT JOIN geography buyer ON c_nationkey = buyer.n_nationkey
    LEFT JOIN supplier ON l_suppkey = s_suppkey
    LEFT JOIN geography seller ON s_nationkey = seller.n_nationkey
    LEFT JOIN part ON l_partkey = p_partkey
)
SELECT grouping(supplier_region, customer_region, category)::INT AS grouping_level,
    supplier_region, customer_region, category, count(*) AS line_count,
    coalesce(sum(net), 0)::DOUBLE AS net_sales
FROM labelled
GROUP BY GROUPING SETS (
    (supplier_region, customer_region), (supplier_region, category), (category), ()
)
