-- Each row of a month with the three-valued Kubernetes label flag.
SELECT sku.id AS sku_id, cost, COALESCE(CAST(to_json(labels) AS VARCHAR), '[]') AS labels,
       CASE WHEN labels IS NULL THEN false
            WHEN len(list_filter(labels, lambda l: l.key IN ('goog-gke-node', 'goog-gke-volume'))) > 0 THEN true
            WHEN len(list_filter(labels, lambda l: l.key IS NULL)) > 0 THEN NULL
            ELSE false END AS has_key
FROM cost_lines
WHERE invoice.month = '@month'
