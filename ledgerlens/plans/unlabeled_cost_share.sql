-- Gross cost without labels and its share per month, service and currency.
SELECT invoice_month, service, currency, CAST(ROUND(total, 2) AS DOUBLE) AS total_cost, CAST(ROUND(unlabeled, 2) AS DOUBLE) AS unlabeled_cost,
       CASE WHEN total <> 0 THEN CAST(unlabeled AS DOUBLE) / CAST(total AS DOUBLE) END AS unlabeled_share
FROM (
  SELECT invoice.month AS invoice_month, service.description AS service, currency, SUM(CAST(CAST(cost AS VARCHAR) AS DECIMAL(27,15))) AS total,
         COALESCE(SUM(CAST(CAST(cost AS VARCHAR) AS DECIMAL(27,15))) FILTER (WHERE COALESCE(len(labels), 0) = 0), 0) AS unlabeled
  FROM cost_lines
  GROUP BY 1, 2, 3
)
