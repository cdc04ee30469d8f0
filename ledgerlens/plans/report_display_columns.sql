-- Printed text of the CPU and memory report rows.
WITH r AS (
  SELECT labels, CAST(total_cost AS DECIMAL(20,2)) AS total_cost, currency, description, CAST(amount AS DECIMAL(20,2)) AS amount, unit,
         CAST(credit_amount AS DECIMAL(20,2)) AS credit_amount, credit_name,
         CAST(total_cost + credit_amount AS DECIMAL(20,2)) AS cost_after_credit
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
  WHERE total_cost > 100
)
SELECT labels, description, currency, unit, credit_name,
       array_to_string(list_transform(from_json(labels, '[{"key":"VARCHAR","value":"VARCHAR"}]'),
                                      lambda l: COALESCE(l.key, 'null') || ': ' || COALESCE(l.value, 'null') || chr(10)), '') AS labels_text,
       regexp_replace(regexp_replace(CAST(total_cost AS VARCHAR), '0+$', ''), '\.$', '') || ' ' || currency AS cost_text,
       COALESCE(regexp_replace(regexp_replace(CAST(amount AS VARCHAR), '0+$', ''), '\.$', ''), 'null') || ' ' || COALESCE(unit, 'null') || 's' AS usage_text,
       credit_name || chr(10) || regexp_replace(regexp_replace(CAST(credit_amount AS VARCHAR), '0+$', ''), '\.$', '') || ' ' || currency AS credit_text,
       CAST(cost_after_credit AS VARCHAR) || ' ' || currency AS cost_after_credit_text
FROM r
