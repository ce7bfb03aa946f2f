WITH batch AS {{staged_customers}}
SELECT *, if(customer_id IN (SELECT customer_id FROM cliente), 'updated', 'inserted') AS action FROM batch
UNION ALL
SELECT * EXCLUDE (id_cliente), 'kept' FROM cliente ANTI JOIN batch USING (customer_id)
