-- Regular CPU and memory cost of a month once per row: gross, credits and net.
SELECT COALESCE(CAST(to_json(labels) AS VARCHAR), '[]') AS labels, sku.description AS sku, currency, usage.pricing_unit AS unit,
       CAST(ROUND(SUM(CAST(CAST(cost AS VARCHAR) AS DECIMAL(27,15))), 2) AS DOUBLE) AS gross_cost,
       CAST(ROUND(SUM(COALESCE(list_sum(list_transform(credits, lambda c: CAST(CAST(c.amount AS VARCHAR) AS DECIMAL(27,15)))), 0)), 2) AS DOUBLE) AS credit_total,
       CAST(ROUND(SUM(CAST(CAST(cost AS VARCHAR) AS DECIMAL(27,15))) + SUM(COALESCE(list_sum(list_transform(credits, lambda c: CAST(CAST(c.amount AS VARCHAR) AS DECIMAL(27,15)))), 0)), 2) AS DOUBLE) AS net_cost,
       CAST(ROUND(SUM(CAST(CAST(usage.amount_in_pricing_units AS VARCHAR) AS DECIMAL(38,15))), 2) AS DOUBLE) AS amount
FROM cost_lines
WHERE invoice.month = '@month'
  AND NOT contains(sku.description, 'Preemptible')
  AND (contains(sku.description, 'Core') OR contains(sku.description, 'Ram') OR contains(sku.description, 'Cpu'))
GROUP BY 1, 2, 3, 4
