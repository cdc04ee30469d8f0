-- Gross and net cost of every month by service, project and region, with all subtotals.
SELECT invoice_month, currency,
       array_to_string(list_filter([CASE WHEN GROUPING(service) = 0 THEN 'service' END, CASE WHEN GROUPING(project_id) = 0 THEN 'project_id' END,
                                    CASE WHEN GROUPING(region) = 0 THEN 'region' END], lambda x: x IS NOT NULL), ',') AS level,
       service, project_id, region, COUNT(*) AS rows, CAST(ROUND(SUM(cost), 2) AS DOUBLE) AS gross_cost, CAST(ROUND(SUM(cost + credit), 2) AS DOUBLE) AS net_cost
FROM (
  SELECT invoice.month AS invoice_month, currency, service.description AS service, project.id AS project_id, location.region AS region,
         COALESCE(CAST(CAST(cost AS VARCHAR) AS DECIMAL(27,15)), 0) AS cost,
         COALESCE(list_sum(list_transform(credits, lambda c: CAST(CAST(c.amount AS VARCHAR) AS DECIMAL(27,15)))), 0) AS credit
  FROM cost_lines WHERE regexp_full_match(invoice.month, '[0-9]{4}(0[1-9]|1[0-2])')
)
GROUP BY invoice_month, currency, CUBE (service, project_id, region)
