SELECT o_orderkey AS order_id, coalesce(c_custkey, -1) AS customer_key,
    coalesce(strftime(o_orderdate, '%Y%m%d')::INT, -1) AS date_key, o_orderdate::DATE AS order_date,
    o_orderstatus AS status, o_orderpriority AS priority,
    try_cast(o_totalprice::TEXT AS DECIMAL(18, 2)) AS header_total,
    count(l_orderkey) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS quantity,
    coalesce(sum(net), 0)::DECIMAL(34, 4) AS net_amount
FROM orders
LEFT JOIN customer ON o_custkey = c_custkey
LEFT JOIN ledger_lines ON l_orderkey = o_orderkey
GROUP BY ALL
