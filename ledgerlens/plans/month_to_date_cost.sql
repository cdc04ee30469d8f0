-- Running month-to-date gross cost per service and currency within a month.
SELECT service, currency, usage_date, CAST(ROUND(day, 2) AS DOUBLE) AS day_cost,
       CAST(ROUND(SUM(day) OVER (PARTITION BY service, currency ORDER BY usage_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2) AS DOUBLE) AS mtd_cost
FROM (
  SELECT service.description AS service, currency, CAST(usage_start_time AT TIME ZONE 'UTC' AS DATE) AS usage_date,
         COALESCE(SUM(CAST(CAST(cost AS VARCHAR) AS DECIMAL(27,15))), 0) AS day
  FROM cost_lines WHERE invoice.month = '@month' GROUP BY 1, 2, 3
)
