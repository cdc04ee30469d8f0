-- Cost exported after its invoice month ended, per month and currency.
SELECT invoice_month, currency, COUNT(*) AS rows,
       CAST(ROUND(SUM(CAST(CAST(cost AS VARCHAR) AS DECIMAL(27,15))), 2) AS DOUBLE) AS total_cost,
       COUNT(*) FILTER (WHERE late) AS late_rows,
       CAST(ROUND(COALESCE(SUM(CAST(CAST(cost AS VARCHAR) AS DECIMAL(27,15))) FILTER (WHERE late), 0), 2) AS DOUBLE) AS late_cost
FROM (
  SELECT invoice.month AS invoice_month, currency, cost,
         (export_time AT TIME ZONE 'UTC') >= strptime(invoice.month || '01', '%Y%m%d') + INTERVAL 1 MONTH AS late
  FROM cost_lines
  WHERE regexp_full_match(invoice.month, '[0-9]{4}(0[1-9]|1[0-2])')
)
GROUP BY 1, 2
