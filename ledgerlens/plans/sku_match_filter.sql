-- Rows of one month whose SKU names CPU or memory and is not preemptible.
SELECT sku.id AS sku_id, sku.description AS sku, cost, currency, COALESCE(CAST(to_json(labels) AS VARCHAR), '[]') AS labels
FROM cost_lines
WHERE invoice.month = '@month'
  AND NOT contains(sku.description, 'Preemptible')
  AND (contains(sku.description, 'Core') OR contains(sku.description, 'Ram') OR contains(sku.description, 'Cpu'))
