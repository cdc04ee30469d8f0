-- The most expensive Cloud Storage resources of a month before credits, ties broken by the keys.
SELECT description, CAST(total_cost AS DOUBLE) AS total_cost, currency, labels
FROM (
  SELECT sku.description AS description, currency, COALESCE(CAST(to_json(labels) AS VARCHAR), '[]') AS labels,
         ROUND(SUM(CAST(CAST(cost AS VARCHAR) AS DECIMAL(27,15))), 2) AS total_cost
  FROM cost_lines
  WHERE invoice.month = '@month' AND service.description = 'Cloud Storage'
  GROUP BY 1, 2, 3
)
WHERE total_cost <> 0
ORDER BY total_cost DESC, description ASC NULLS FIRST, currency ASC NULLS FIRST, labels ASC NULLS FIRST
LIMIT @limit
