-- SKU totals of a month whose rounded gross cost exceeds the threshold.
SELECT sku, currency, CAST(total_cost AS DOUBLE) AS total_cost
FROM (
  SELECT sku.description AS sku, currency, ROUND(SUM(CAST(CAST(cost AS VARCHAR) AS DECIMAL(27,15))), 2) AS total_cost
  FROM cost_lines WHERE invoice.month = '@month' GROUP BY 1, 2
)
WHERE total_cost > @min_cost
