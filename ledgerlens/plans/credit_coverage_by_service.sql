-- Share of each service's monthly gross cost covered by credits.
SELECT invoice_month, service, currency, CAST(ROUND(gross, 2) AS DOUBLE) AS gross_cost, CAST(ROUND(credits, 2) AS DOUBLE) AS credit_total,
       CASE WHEN gross > 0 THEN CAST(-credits AS DOUBLE) / CAST(gross AS DOUBLE) END AS coverage
FROM (
  SELECT invoice.month AS invoice_month, service.description AS service, currency, SUM(CAST(CAST(cost AS VARCHAR) AS DECIMAL(27,15))) AS gross, SUM(COALESCE(list_sum(list_transform(credits, lambda c: CAST(CAST(c.amount AS VARCHAR) AS DECIMAL(27,15)))), 0)) AS credits
  FROM cost_lines
  GROUP BY 1, 2, 3
)
