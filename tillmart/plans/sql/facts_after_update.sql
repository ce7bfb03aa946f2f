-- The facts once the staged batch is merged and the requested orders are deleted.
FROM {{normalize_staging}} ANTI JOIN (SELECT trim(order_id, ' ') AS order_id FROM order_deletions) USING (order_id)
