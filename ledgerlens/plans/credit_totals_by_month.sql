-- Credits per month, credit name and currency over every credit entry.
SELECT invoice_month, credit.name AS credit_name, currency, COUNT(*) AS entries,
       CAST(ROUND(COALESCE(SUM(CAST(CAST(credit.amount AS VARCHAR) AS DECIMAL(27,15))), 0), 2) AS DOUBLE) AS credit_amount
FROM (SELECT invoice.month AS invoice_month, currency, UNNEST(credits) AS credit FROM cost_lines)
GROUP BY 1, 2, 3
