-- The best hourly commitment per account: every level of hourly spend, and zero, priced over all hours.
WITH span AS (
  SELECT MIN(epoch(usage_start_time)::BIGINT // 3600) AS h0, MAX(epoch(usage_start_time)::BIGINT // 3600) AS h1 FROM cost_lines
), spend AS (
  SELECT billing_account_id, currency, epoch(usage_start_time)::BIGINT // 3600 AS h, SUM(CAST(CAST(cost AS VARCHAR) AS DECIMAL(27,15))) AS spend
  FROM cost_lines
  WHERE cost > 0 AND NOT contains(sku.description, 'Preemptible')
    AND (contains(sku.description, 'Core') OR contains(sku.description, 'Ram') OR contains(sku.description, 'Cpu'))
  GROUP BY ALL
), level AS (
  SELECT DISTINCT billing_account_id, currency, spend AS c FROM spend UNION SELECT DISTINCT billing_account_id, currency, 0 FROM spend
), priced AS (
  SELECT l.billing_account_id, l.currency, d.discount, CAST(l.c AS DOUBLE) AS c, CAST(SUM(s.spend) AS DOUBLE) AS on_demand,
         CAST(l.c AS DOUBLE) * (1 - d.discount) * (ANY_VALUE(h1) - ANY_VALUE(h0) + 1) + CAST(SUM(greatest(s.spend - l.c, 0)) AS DOUBLE) AS committed
  FROM level l JOIN spend s ON l.billing_account_id = s.billing_account_id AND l.currency = s.currency,
       (VALUES (0.28::DOUBLE), (0.46::DOUBLE)) d(discount), span
  GROUP BY l.billing_account_id, l.currency, d.discount, l.c
)
SELECT billing_account_id, currency, discount, arg_min(c, (committed, c)) AS commitment, ANY_VALUE(on_demand) AS on_demand_cost,
       MIN(committed) AS committed_cost, ANY_VALUE(on_demand) - MIN(committed) AS saving
FROM priced GROUP BY billing_account_id, currency, discount
