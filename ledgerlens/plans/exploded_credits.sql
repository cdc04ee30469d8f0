-- One row per credit of each row of a month; rows without credits once.
SELECT sku.id AS sku_id, cost, currency,
       CAST(i AS INTEGER) AS credit_index, credits[i].name AS credit_name, credits[i].amount AS credit_amount
FROM (
  SELECT sku, cost, currency, credits,
         UNNEST(CASE WHEN len(credits) > 0 THEN range(1, len(credits) + 1) ELSE [NULL::BIGINT] END) AS i
  FROM cost_lines
  WHERE invoice.month = '@month'
)
