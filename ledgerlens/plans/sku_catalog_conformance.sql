-- Billed SKU id and description pairs against the SKU catalog.
SELECT p.sku_id, p.description, p.rows, p.first_usage, p.last_usage,
       c.sku_id IS NOT NULL AS in_catalog, c.sku_description AS catalog_description,
       COALESCE(p.description = c.sku_description, false) AS matches
FROM (
  SELECT sku.id AS sku_id, sku.description AS description, COUNT(*) AS rows,
         MIN(usage_start_time) AS first_usage, MAX(usage_start_time) AS last_usage
  FROM cost_lines GROUP BY 1, 2
) p
LEFT JOIN sku_catalog c ON p.sku_id = c.sku_id
