-- Gross, credit and net cost per month, billing account and currency.
SELECT invoice.month AS invoice_month, billing_account_id, currency, COUNT(*) AS rows,
       CAST(ROUND(SUM(CAST(CAST(cost AS VARCHAR) AS DECIMAL(27,15))), 2) AS DOUBLE) AS gross_cost,
       CAST(ROUND(SUM(COALESCE(list_sum(list_transform(credits, lambda c: CAST(CAST(c.amount AS VARCHAR) AS DECIMAL(27,15)))), 0)), 2) AS DOUBLE) AS credit_total,
       CAST(ROUND(SUM(CAST(CAST(cost AS VARCHAR) AS DECIMAL(27,15))) + SUM(COALESCE(list_sum(list_transform(credits, lambda c: CAST(CAST(c.amount AS VARCHAR) AS DECIMAL(27,15)))), 0)), 2) AS DOUBLE) AS net_cost
FROM cost_lines
GROUP BY 1, 2, 3
