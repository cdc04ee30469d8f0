-- Rows and cost per month, currency and export delay band.
SELECT invoice_month, currency, band, COUNT(*) AS rows,
       CAST(ROUND(COALESCE(SUM(CAST(CAST(cost AS VARCHAR) AS DECIMAL(27,15))), 0), 2) AS DOUBLE) AS total_cost
FROM (
  SELECT invoice.month AS invoice_month, currency, cost,
         CASE WHEN d >= 720 * 3600000000 THEN '30d_or_more'
              WHEN d >= 72 * 3600000000 THEN '3d_to_30d'
              WHEN d >= 24 * 3600000000 THEN '1d_to_3d'
              WHEN d >= 6 * 3600000000 THEN '6h_to_1d'
              ELSE 'under_6h' END AS band
  FROM (SELECT *, epoch_us(export_time) - epoch_us(usage_end_time) AS d FROM cost_lines)
)
GROUP BY 1, 2, 3
