-- Effective net unit price per SKU, currency, unit and month against the calendar month before.
WITH monthly AS (
  SELECT invoice.month AS invoice_month, sku.id AS sku_id, currency, usage.pricing_unit AS unit,
         SUM(CAST(CAST(usage.amount_in_pricing_units AS VARCHAR) AS DECIMAL(38,15))) AS amount,
         SUM(CAST(CAST(cost AS VARCHAR) AS DECIMAL(27,15))) AS gross, SUM(COALESCE(list_sum(list_transform(credits, lambda c: CAST(CAST(c.amount AS VARCHAR) AS DECIMAL(27,15)))), 0)) AS credits
  FROM cost_lines
  WHERE regexp_full_match(invoice.month, '[0-9]{4}(0[1-9]|1[0-2])')
  GROUP BY 1, 2, 3, 4
),
priced AS (
  SELECT invoice_month, sku_id, currency, unit,
         CASE WHEN amount <> 0 AND gross IS NOT NULL THEN CAST(gross + credits AS DOUBLE) / CAST(amount AS DOUBLE) END AS unit_price
  FROM monthly
)
SELECT a.invoice_month, a.sku_id, a.currency, a.unit, a.unit_price, b.unit_price AS previous_unit_price,
       CASE WHEN b.unit_price <> 0 THEN (a.unit_price - b.unit_price) / abs(b.unit_price) END AS change,
       COALESCE(abs(CASE WHEN b.unit_price <> 0 THEN (a.unit_price - b.unit_price) / abs(b.unit_price) END) >= 0.1, false) AS large_change
FROM priced a
LEFT JOIN priced b
  ON strftime(strptime(b.invoice_month || '01', '%Y%m%d') + INTERVAL 1 MONTH, '%Y%m') = a.invoice_month
 AND a.sku_id IS NOT DISTINCT FROM b.sku_id AND a.currency IS NOT DISTINCT FROM b.currency AND a.unit IS NOT DISTINCT FROM b.unit
