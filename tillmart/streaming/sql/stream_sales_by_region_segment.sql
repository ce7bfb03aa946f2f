SELECT id_cliente IS NOT NULL AS is_known, cliente.region, cliente.segment, count(*) AS line_count,
       coalesce(sum(sales), 0)::DECIMAL(24, 2) AS total_sales
FROM {{cleansed_rows}} lines LEFT JOIN cliente USING (customer_id)
GROUP BY ALL
