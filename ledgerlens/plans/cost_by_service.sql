-- Net cost per service and currency in one month: exact decimal sums, rounded, zero totals dropped.
SELECT description, CAST(total_cost AS DOUBLE) AS total_cost, currency
FROM (
  SELECT service.description AS description, currency,
         ROUND(SUM(CAST(CAST(cost AS VARCHAR) AS DECIMAL(27,15))) + SUM(COALESCE(list_sum(list_transform(credits, lambda c: CAST(CAST(c.amount AS VARCHAR) AS DECIMAL(27,15)))), 0)), 2) AS total_cost
  FROM cost_lines
  WHERE invoice.month = '@month'
  GROUP BY 1, 2
)
WHERE total_cost <> 0
ORDER BY total_cost DESC
