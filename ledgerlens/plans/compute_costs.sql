-- Compute Engine resources over a threshold after credits, with usage.
SELECT CAST(total_cost AS DOUBLE) AS total_cost, currency, description, labels, CAST(amount AS DOUBLE) AS amount, unit
FROM (
  SELECT currency, sku.description AS description, COALESCE(CAST(to_json(labels) AS VARCHAR), '[]') AS labels, usage.pricing_unit AS unit,
         ROUND(SUM(CAST(CAST(cost AS VARCHAR) AS DECIMAL(27,15))) + SUM(COALESCE(list_sum(list_transform(credits, lambda c: CAST(CAST(c.amount AS VARCHAR) AS DECIMAL(27,15)))), 0)), 2) AS total_cost,
         ROUND(SUM(CAST(CAST(usage.amount_in_pricing_units AS VARCHAR) AS DECIMAL(38,15))), 2) AS amount
  FROM cost_lines
  WHERE invoice.month = '@month' AND service.description = 'Compute Engine'
  GROUP BY 1, 2, 3, 4
)
WHERE total_cost > @min_cost
ORDER BY total_cost DESC
