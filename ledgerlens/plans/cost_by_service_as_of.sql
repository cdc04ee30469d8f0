-- Net cost per service of a month as known at a past export time, beside today's figure.
SELECT description, currency, CAST(as_of AS DOUBLE) AS total_as_of, CAST(now AS DOUBLE) AS total_now, CAST(now - as_of AS DOUBLE) AS restated
FROM (
  SELECT service.description AS description, currency,
         ROUND(COALESCE(SUM(CAST(CAST(cost AS VARCHAR) AS DECIMAL(27,15))) FILTER (WHERE known), 0) + COALESCE(SUM(COALESCE(list_sum(list_transform(credits, lambda c: CAST(CAST(c.amount AS VARCHAR) AS DECIMAL(27,15)))), 0)) FILTER (WHERE known), 0), 2) AS as_of,
         ROUND(COALESCE(SUM(CAST(CAST(cost AS VARCHAR) AS DECIMAL(27,15))), 0) + SUM(COALESCE(list_sum(list_transform(credits, lambda c: CAST(CAST(c.amount AS VARCHAR) AS DECIMAL(27,15)))), 0)), 2) AS now
  FROM (SELECT *, (export_time AT TIME ZONE 'UTC') <= TIMESTAMP '@as_of' AS known FROM cost_lines WHERE invoice.month = '@month')
  GROUP BY 1, 2
)
