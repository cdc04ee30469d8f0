-- Preemptible resources of any service over a threshold before credits, with usage.
SELECT labels, CAST(total_cost AS DOUBLE) AS total_cost, currency, description, CAST(amount AS DOUBLE) AS amount, unit
FROM (
  SELECT COALESCE(CAST(to_json(labels) AS VARCHAR), '[]') AS labels, sku.description AS description, currency, usage.pricing_unit AS unit,
         ROUND(SUM(CAST(CAST(cost AS VARCHAR) AS DECIMAL(27,15))), 2) AS total_cost,
         ROUND(SUM(CAST(CAST(usage.amount_in_pricing_units AS VARCHAR) AS DECIMAL(38,15))), 2) AS amount
  FROM cost_lines
  WHERE invoice.month = '@month' AND contains(sku.description, 'Preemptible')
  GROUP BY 1, 2, 3, 4
)
WHERE total_cost > @min_cost
ORDER BY total_cost DESC
