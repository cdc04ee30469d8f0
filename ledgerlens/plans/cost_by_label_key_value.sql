-- Gross cost of a month per label key and value; a row counts once under each distinct pair.
SELECT label.key AS key, label.value AS value, currency, COUNT(*) AS rows, CAST(ROUND(SUM(CAST(CAST(cost AS VARCHAR) AS DECIMAL(27,15))), 2) AS DOUBLE) AS total_cost
FROM (SELECT currency, cost, UNNEST(list_distinct(labels)) AS label FROM cost_lines WHERE invoice.month = '@month')
GROUP BY 1, 2, 3
