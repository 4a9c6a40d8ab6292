SELECT coalesce(r_name, 'Unknown') AS region, date_trunc('month', o_orderdate)::DATE AS order_month,
    count(DISTINCT l_orderkey) AS order_count, coalesce(sum(quantity), 0)::BIGINT AS units,
    coalesce(sum(net), 0)::DOUBLE AS net_sales
FROM ledger_lines
LEFT JOIN orders ON l_orderkey = o_orderkey
LEFT JOIN customer ON o_custkey = c_custkey
LEFT JOIN geography ON c_nationkey = n_nationkey
GROUP BY ALL
