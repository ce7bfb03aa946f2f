WITH used AS (SELECT unnest([order_date, ship_date]) AS day FROM pedido),
days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS full_date FROM used)
SELECT strftime(full_date, '%Y%m%d')::INT AS date_sk, full_date, year(full_date)::INT AS year,
       quarter(full_date)::INT AS quarter, month(full_date)::INT AS month, day(full_date)::INT AS day,
       isodow(full_date)::INT AS day_of_week, dayname(full_date) IN ('Saturday', 'Sunday') AS is_weekend
FROM days
