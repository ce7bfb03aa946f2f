WITH orders AS (
    SELECT nullif(trim(ship_mode, ' '), '') AS ship_mode, order_date, order_value,
           CASE WHEN ship_date IS NOT NULL THEN greatest(ship_date, order_date) END AS leaves
    FROM {{valued_orders}}
),
states AS (
    SELECT orders.*, full_date, order_date <= full_date AND (leaves IS NULL OR leaves > full_date) AS is_open
    FROM orders, {{dim_date_load}}
    WHERE full_date >= (SELECT min(order_date) FROM pedido)
)
SELECT ship_mode, full_date, count(*) FILTER (order_date = full_date) AS placed_orders,
       count(*) FILTER (leaves = full_date) AS shipped_orders, count(*) FILTER (is_open) AS open_orders,
       coalesce(sum(order_value) FILTER (is_open), 0)::DECIMAL(24, 2) AS open_value
FROM states
GROUP BY ALL
