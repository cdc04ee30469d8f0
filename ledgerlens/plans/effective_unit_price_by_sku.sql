-- Gross and net cost per pricing unit of each SKU, month, currency and unit.
SELECT invoice_month, sku_id, currency, unit, CAST(ROUND(amount, 2) AS DOUBLE) AS amount,
       CASE WHEN amount <> 0 AND gross IS NOT NULL THEN CAST(gross AS DOUBLE) / CAST(amount AS DOUBLE) END AS gross_unit_price,
       CASE WHEN amount <> 0 AND gross IS NOT NULL THEN CAST(gross + credits AS DOUBLE) / CAST(amount AS DOUBLE) END AS net_unit_price
FROM (
  SELECT invoice.month AS invoice_month, sku.id AS sku_id, currency, usage.pricing_unit AS unit,
         SUM(CAST(CAST(usage.amount_in_pricing_units AS VARCHAR) AS DECIMAL(38,15))) AS amount, SUM(CAST(CAST(cost AS VARCHAR) AS DECIMAL(27,15))) AS gross, SUM(COALESCE(list_sum(list_transform(credits, lambda c: CAST(CAST(c.amount AS VARCHAR) AS DECIMAL(27,15)))), 0)) AS credits
  FROM cost_lines
  GROUP BY 1, 2, 3, 4
)
