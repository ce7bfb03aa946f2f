WITH old_values AS (
    SELECT 'customer' AS entity, customer_id AS business_key, attribute, value
    FROM cliente UNPIVOT INCLUDE NULLS (value FOR attribute IN (COLUMNS(* EXCLUDE (id_cliente, customer_id))))
    UNION ALL
    SELECT 'product', product_id, attribute, value
    FROM produto UNPIVOT INCLUDE NULLS (value FOR attribute IN (product_name, category, sub_category))
),
new_values AS (
    SELECT 'customer' AS entity, customer_id AS business_key, attribute, value
    FROM {{staged_customers}} UNPIVOT INCLUDE NULLS (value FOR attribute IN (COLUMNS(* EXCLUDE (customer_id))))
    UNION ALL
    SELECT 'product', product_id, attribute, value
    FROM {{staged_products}} UNPIVOT INCLUDE NULLS (value FOR attribute IN (product_name, category, sub_category))
)
SELECT entity, business_key, attribute, old_values.value AS old_value, new_values.value AS new_value,
       if(old_value IS NULL, 'filled', if(new_value IS NULL, 'erased', 'replaced')) AS change_kind
FROM old_values JOIN new_values USING (entity, business_key, attribute)
WHERE old_values.value IS DISTINCT FROM new_values.value
