-- Each row of a month with the exact sum of its own credits.
SELECT sku.id AS sku_id, cost, CAST(COALESCE(list_sum(list_transform(credits, lambda c: CAST(CAST(c.amount AS VARCHAR) AS DECIMAL(27,15)))), 0) AS DOUBLE) AS credit_total
FROM cost_lines
WHERE invoice.month = '@month'
