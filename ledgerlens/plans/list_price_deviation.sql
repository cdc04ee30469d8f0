-- Billed USD cost of each catalogued SKU per month against amount times list price.
SELECT invoice_month, sku_id, CAST(ROUND(amount, 2) AS DOUBLE) AS amount, CAST(ROUND(billed, 2) AS DOUBLE) AS billed_cost,
       CAST(ROUND(list_cost, 2) AS DOUBLE) AS list_cost,
       CASE WHEN list_cost <> 0 THEN CAST(billed AS DOUBLE) / CAST(list_cost AS DOUBLE) END AS ratio
FROM (
  SELECT b.invoice_month, b.sku_id, b.amount, b.billed,
         CAST(b.amount AS DECIMAL(22,10)) * CAST(c.list_price_usd AS DECIMAL(16,10)) AS list_cost
  FROM (
    SELECT invoice.month AS invoice_month, sku.id AS sku_id,
           COALESCE(SUM(CAST(CAST(usage.amount_in_pricing_units AS VARCHAR) AS DECIMAL(38,15))), 0) AS amount, COALESCE(SUM(CAST(CAST(cost AS VARCHAR) AS DECIMAL(27,15))), 0) AS billed
    FROM cost_lines WHERE currency = 'USD' GROUP BY 1, 2
  ) b
  JOIN sku_catalog c ON b.sku_id = c.sku_id
)
