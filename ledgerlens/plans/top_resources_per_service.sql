-- The five resources with the highest gross cost in each service for a month.
SELECT service, CAST(rank AS INTEGER) AS rank, sku, labels, currency, total_cost
FROM (
  SELECT service, sku, labels, currency, CAST(total AS DOUBLE) AS total_cost,
         ROW_NUMBER() OVER (PARTITION BY service ORDER BY total DESC, sku ASC NULLS FIRST, labels ASC NULLS FIRST, currency ASC NULLS FIRST) AS rank
  FROM (
    SELECT service.description AS service, sku.description AS sku, COALESCE(CAST(to_json(labels) AS VARCHAR), '[]') AS labels, currency, ROUND(SUM(CAST(CAST(cost AS VARCHAR) AS DECIMAL(27,15))), 2) AS total
    FROM cost_lines WHERE invoice.month = '@month' GROUP BY 1, 2, 3, 4
  )
  WHERE total <> 0
)
WHERE rank <= 5
