WITH sold AS (
    SELECT unnest(['customer', 'product']) AS entity, unnest([customer_id, product_id]) AS business_key, sales
    FROM {{facts}}
)
SELECT attribute, old_value, new_value, count(DISTINCT business_key) AS member_count,
       sum(sales)::DECIMAL(24, 2) AS moved_sales
FROM {{upsert_change_log}} JOIN sold USING (entity, business_key)
WHERE attribute IN ('region', 'segment', 'category')
GROUP BY ALL
