SELECT l_orderkey AS order_id, l_linenumber AS line_number, coalesce(c_custkey, -1) AS customer_key,
    coalesce(p_partkey, -1) AS product_key, coalesce(s_suppkey, -1) AS supplier_key,
    coalesce(strftime(o_orderdate, '%Y%m%d')::INT, -1) AS date_key, o_orderdate::DATE AS order_date,
    date_trunc('month', o_orderdate)::DATE AS order_month, l_shipdate::DATE AS ship_date,
    quantity, gross_amount, discount_rate, tax_rate, net::DECIMAL(24, 4) AS net_amount,
    (net * tax_rate)::DECIMAL(29, 6) AS tax_amount,
    coalesce(l_returnflag = 'R', false) AS is_returned
FROM ledger_lines
LEFT JOIN orders ON l_orderkey = o_orderkey
LEFT JOIN customer ON o_custkey = c_custkey
LEFT JOIN part ON l_partkey = p_partkey
LEFT JOIN supplier ON l_suppkey = s_suppkey
