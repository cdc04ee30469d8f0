-- Usage per SKU and pricing unit in a month.
SELECT sku.description AS sku, usage.pricing_unit AS unit, COUNT(*) AS rows,
       CAST(ROUND(SUM(CAST(CAST(usage.amount_in_pricing_units AS VARCHAR) AS DECIMAL(38,15))), 2) AS DOUBLE) AS amount
FROM cost_lines
WHERE invoice.month = '@month'
GROUP BY 1, 2
