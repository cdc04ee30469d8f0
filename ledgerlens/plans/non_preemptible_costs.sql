-- Regular CPU and memory cost per credit name; each row repeats once per credit before summing.
SELECT labels, CAST(total_cost AS DOUBLE) AS total_cost, currency, description, CAST(amount AS DOUBLE) AS amount, unit,
       CAST(credit_amount AS DOUBLE) AS credit_amount, credit_name,
       CAST(total_cost + credit_amount AS DOUBLE) AS cost_after_credit
FROM (
  SELECT COALESCE(CAST(to_json(labels) AS VARCHAR), '[]') AS labels, sku.description AS description, currency, usage.pricing_unit AS unit,
         COALESCE(credit.name, '') AS credit_name,
         ROUND(SUM(CAST(CAST(cost AS VARCHAR) AS DECIMAL(27,15))), 2) AS total_cost,
         ROUND(SUM(CAST(CAST(usage.amount_in_pricing_units AS VARCHAR) AS DECIMAL(38,15))), 2) AS amount,
         ROUND(SUM(COALESCE(CAST(CAST(credit.amount AS VARCHAR) AS DECIMAL(27,15)), 0)), 2) AS credit_amount
  FROM (
    SELECT labels, sku, currency, usage, cost, UNNEST(CASE WHEN len(credits) > 0 THEN credits ELSE [NULL::STRUCT(name VARCHAR, amount DOUBLE)] END) AS credit
    FROM cost_lines
    WHERE invoice.month = '@month'
      AND NOT contains(sku.description, 'Preemptible')
      AND (contains(sku.description, 'Core') OR contains(sku.description, 'Ram') OR contains(sku.description, 'Cpu'))
  )
  GROUP BY 1, 2, 3, 4, 5
)
WHERE total_cost > @min_cost
ORDER BY total_cost DESC
