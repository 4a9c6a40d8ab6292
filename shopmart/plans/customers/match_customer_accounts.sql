WITH RECURSIVE contacts AS (
    SELECT customer_id, 'email:' || nullif(lower(trim(email, ' ')), '') AS contact
    FROM shop_customers
    UNION ALL
    SELECT customer_id, 'phone:' || nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '')
    FROM shop_customers
),
links AS (
    SELECT a.customer_id AS member_id, b.customer_id AS linked_id
    FROM contacts a JOIN contacts b USING (contact)
),
reachable AS (
    SELECT customer_id, customer_id AS member_id FROM shop_customers
    UNION
    SELECT customer_id, linked_id FROM reachable JOIN links USING (member_id)
)
SELECT reachable.customer_id, first(member_id ORDER BY signed_up_on, member_id) AS master_id,
    count(*) AS group_size
FROM reachable JOIN shop_customers ON member_id = shop_customers.customer_id
GROUP BY ALL
