-- The k most expensive resources of a month by gross cost, ranked.
SELECT CAST(rank AS INTEGER) AS rank, sku, currency, labels, total_cost
FROM (
  SELECT ROW_NUMBER() OVER (ORDER BY total_cost DESC, sku ASC NULLS FIRST, currency ASC NULLS FIRST, labels ASC NULLS FIRST) AS rank,
         sku, currency, labels, CAST(total_cost AS DOUBLE) AS total_cost
  FROM (
    SELECT sku.description AS sku, currency, COALESCE(CAST(to_json(labels) AS VARCHAR), '[]') AS labels, ROUND(SUM(CAST(CAST(cost AS VARCHAR) AS DECIMAL(27,15))), 2) AS total_cost
    FROM cost_lines WHERE invoice.month = '@month' GROUP BY 1, 2, 3
  )
  WHERE total_cost <> 0
)
WHERE rank <= @k
