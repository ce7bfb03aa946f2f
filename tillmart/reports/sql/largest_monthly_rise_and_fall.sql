WITH months AS (SELECT * EXCLUDE (vendas_mes_anterior) FROM {{monthly_sales_change}})
SELECT 'rise' AS kind, * FROM months
WHERE diferenca_vs_mes_anterior > 0 AND diferenca_vs_mes_anterior = (SELECT max(diferenca_vs_mes_anterior) FROM months)
UNION ALL
SELECT 'fall', * FROM months
WHERE diferenca_vs_mes_anterior < 0 AND diferenca_vs_mes_anterior = (SELECT min(diferenca_vs_mes_anterior) FROM months)
