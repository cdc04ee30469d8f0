-- The three SKUs with the highest net cost in each project for a month.
SELECT project_id, CAST(rank AS INTEGER) AS rank, sku, currency, net_cost
FROM (
  SELECT project_id, sku, currency, CAST(net AS DOUBLE) AS net_cost,
         ROW_NUMBER() OVER (PARTITION BY project_id ORDER BY net DESC, sku ASC NULLS FIRST, currency ASC NULLS FIRST) AS rank
  FROM (
    SELECT project.id AS project_id, sku.description AS sku, currency, ROUND(SUM(CAST(CAST(cost AS VARCHAR) AS DECIMAL(27,15))) + SUM(COALESCE(list_sum(list_transform(credits, lambda c: CAST(CAST(c.amount AS VARCHAR) AS DECIMAL(27,15)))), 0)), 2) AS net
    FROM cost_lines WHERE invoice.month = '@month' GROUP BY 1, 2, 3
  )
  WHERE net IS NOT NULL
)
WHERE rank <= 3
