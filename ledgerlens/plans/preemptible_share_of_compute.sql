-- Preemptible share of Compute Engine gross cost per month and currency.
SELECT invoice_month, currency, CAST(ROUND(compute, 2) AS DOUBLE) AS compute_cost, CAST(ROUND(pre, 2) AS DOUBLE) AS preemptible_cost,
       CASE WHEN compute <> 0 THEN CAST(pre AS DOUBLE) / CAST(compute AS DOUBLE) END AS share
FROM (
  SELECT invoice.month AS invoice_month, currency,
         COALESCE(SUM(CAST(CAST(cost AS VARCHAR) AS DECIMAL(27,15))), 0) AS compute,
         COALESCE(SUM(CAST(CAST(cost AS VARCHAR) AS DECIMAL(27,15))) FILTER (WHERE contains(sku.description, 'Preemptible')), 0) AS pre
  FROM cost_lines
  WHERE service.description = 'Compute Engine'
  GROUP BY 1, 2
)
