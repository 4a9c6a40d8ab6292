SELECT order_month, ship_country,
    sum(net) FILTER (channel = 'web')::DOUBLE AS web,
    sum(net) FILTER (channel = 'app')::DOUBLE AS app,
    sum(net) FILTER (channel = 'phone')::DOUBLE AS phone,
    sum(net) FILTER (channel = 'marketplace')::DOUBLE AS marketplace
FROM sales
GROUP BY ALL
