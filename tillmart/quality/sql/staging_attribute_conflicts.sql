WITH counted AS (
    SELECT if(attribute IN ('product_name', 'category', 'sub_category'), 'product', 'customer') AS entity,
           if(entity = 'product', product_id, customer_id) AS business_key, attribute, value, count(*) AS copies
    FROM {{cleansed_rows}}
    UNPIVOT (value FOR attribute IN (customer_name, segment, country, city, state, postal_code, region,
                                     product_name, category, sub_category))
    GROUP BY ALL
)
SELECT entity, business_key, attribute, count(*) AS value_count, max(value) AS kept_value,
       arg_max(copies, value) AS kept_rows, last(value ORDER BY copies, value) AS commonest_value,
       max(copies) AS commonest_rows
FROM counted
WHERE business_key IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
