-- One month of billing rows as flat columns.
SELECT service.description AS service, sku.description AS sku, sku.id AS sku_id, cost, currency,
       usage.amount_in_pricing_units AS amount, usage.pricing_unit AS unit, COALESCE(CAST(to_json(labels) AS VARCHAR), '[]') AS labels,
       CAST(COALESCE(len(credits), 0) AS INTEGER) AS n_credits, invoice.month AS invoice_month
FROM cost_lines
WHERE invoice.month = '@month'
