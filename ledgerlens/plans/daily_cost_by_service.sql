-- Gross cost per UTC usage date, service and currency.
SELECT CAST(usage_start_time AT TIME ZONE 'UTC' AS DATE) AS usage_date, service.description AS service, currency,
       COUNT(*) AS rows, CAST(ROUND(SUM(CAST(CAST(cost AS VARCHAR) AS DECIMAL(27,15))), 2) AS DOUBLE) AS total_cost
FROM cost_lines
GROUP BY 1, 2, 3
