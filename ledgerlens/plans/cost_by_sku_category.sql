-- Gross and net cost per month, SKU catalog category and currency.
SELECT invoice.month AS invoice_month, c.category, currency, COUNT(*) AS rows,
       CAST(ROUND(SUM(CAST(CAST(cost AS VARCHAR) AS DECIMAL(27,15))), 2) AS DOUBLE) AS gross_cost,
       CAST(ROUND(SUM(CAST(CAST(cost AS VARCHAR) AS DECIMAL(27,15))) + SUM(COALESCE(list_sum(list_transform(credits, lambda x: CAST(CAST(x.amount AS VARCHAR) AS DECIMAL(27,15)))), 0)), 2) AS DOUBLE) AS net_cost
FROM cost_lines b
LEFT JOIN sku_catalog c ON b.sku.id = c.sku_id
GROUP BY 1, 2, 3
