WITH links AS (
    SELECT 'postal_code_city' AS hierarchy, postal_code AS child_value, city AS parent_value FROM cliente
    UNION ALL SELECT 'state_region', state, region FROM cliente
    UNION ALL SELECT 'state_country', state, country FROM cliente
    UNION ALL SELECT 'sub_category_category', sub_category, category FROM produto
)
SELECT hierarchy, child_value, parent_value, count(*) AS member_count, count(*) = max(count(*)) OVER child AS is_commonest
FROM links
WHERE child_value IS NOT NULL AND parent_value IS NOT NULL
GROUP BY hierarchy, child_value, parent_value
WINDOW child AS (PARTITION BY hierarchy, child_value)
QUALIFY count(*) OVER child > 1
