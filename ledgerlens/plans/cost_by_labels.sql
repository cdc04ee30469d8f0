-- Gross cost per exact label list and currency in a month.
SELECT COALESCE(CAST(to_json(labels) AS VARCHAR), '[]') AS labels, currency, COUNT(*) AS rows,
       CAST(ROUND(SUM(CAST(CAST(cost AS VARCHAR) AS DECIMAL(27,15))), 2) AS DOUBLE) AS total_cost
FROM cost_lines
WHERE invoice.month = '@month'
GROUP BY 1, 2
