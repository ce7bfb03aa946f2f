WITH batch AS {{staged_products}}
SELECT *, if(product_id IN (SELECT product_id FROM produto), 'updated', 'inserted') AS action FROM batch
UNION ALL
SELECT * EXCLUDE (id_produto), 'kept' FROM produto ANTI JOIN batch USING (product_id)
