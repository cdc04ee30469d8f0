-- Rows with negative cost per month, service, SKU and currency.
SELECT invoice.month AS invoice_month, service.description AS service, sku.description AS sku, currency, COUNT(*) AS rows,
       CAST(ROUND(SUM(CAST(CAST(cost AS VARCHAR) AS DECIMAL(27,15))), 2) AS DOUBLE) AS total_cost, MIN(export_time) AS first_export, MAX(export_time) AS last_export
FROM cost_lines
WHERE cost < 0
GROUP BY 1, 2, 3, 4
