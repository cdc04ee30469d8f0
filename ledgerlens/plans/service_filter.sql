-- Rows of one month whose service description equals the given name.
SELECT sku.id AS sku_id, sku.description AS sku, cost, currency, COALESCE(CAST(to_json(labels) AS VARCHAR), '[]') AS labels
FROM cost_lines
WHERE invoice.month = '@month' AND service.description = '@service'
