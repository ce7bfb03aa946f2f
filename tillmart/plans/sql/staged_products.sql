SELECT product_id, product_name, category, sub_category
FROM (SELECT product_id, max(COLUMNS('^(category|sub_category|product_name)$')) AS '\1'
      FROM {{cleansed_rows}} WHERE product_id IS NOT NULL GROUP BY product_id)
