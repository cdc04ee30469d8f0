-- The most specific segments behind a month's change: every combination of service, project, region and label, each compared with all others.
WITH lines AS (
  SELECT row_number() OVER () AS id, currency, service.description AS service, project.id AS project_id, location.region AS region, labels, invoice.month = '@month' AS now,
         COALESCE(CAST(CAST(cost AS VARCHAR) AS DECIMAL(27,15)), 0) + COALESCE(list_sum(list_transform(credits, lambda c: CAST(CAST(c.amount AS VARCHAR) AS DECIMAL(27,15)))), 0) AS net
  FROM cost_lines WHERE invoice.month IN ('@month', strftime(strptime('@month', '%Y%m') - INTERVAL 1 MONTH, '%Y%m'))
), total AS (
  SELECT currency, SUM(CASE WHEN now THEN net ELSE -net END) AS total FROM lines GROUP BY currency
), tagged AS (
  SELECT id, currency, service, project_id, region, NULL AS label_key, NULL AS label_value, now, net FROM lines
  UNION ALL
  SELECT DISTINCT id, currency, service, project_id, region, label.key, label.value, now, net
  FROM (SELECT *, UNNEST(labels) AS label FROM lines) WHERE label.key IS NOT NULL AND label.value IS NOT NULL
), segment AS (
  SELECT currency, service, project_id, region, label_key, label_value, COALESCE(SUM(net) FILTER (WHERE NOT now), 0) AS previous_cost,
         COALESCE(SUM(net) FILTER (WHERE now), 0) AS cost, SUM(CASE WHEN now THEN net ELSE -net END) AS change
  FROM tagged
  GROUP BY currency, label_key, label_value, CUBE (service, project_id, region)
  HAVING (GROUPING(service) = 1 OR service IS NOT NULL) AND (GROUPING(project_id) = 1 OR project_id IS NOT NULL) AND (GROUPING(region) = 1 OR region IS NOT NULL)
     AND NOT (GROUPING(service) = 1 AND GROUPING(project_id) = 1 AND GROUPING(region) = 1 AND label_key IS NULL)
), counting AS (
  SELECT segment.*, CAST(change AS DOUBLE) / CAST(total AS DOUBLE) AS share
  FROM segment JOIN total ON segment.currency IS NOT DISTINCT FROM total.currency WHERE total <> 0 AND CAST(change AS DOUBLE) / CAST(total AS DOUBLE) >= 0.25
)
SELECT currency, service, project_id, region, label_key, label_value, CAST(previous_cost AS DOUBLE) AS previous_cost, CAST(cost AS DOUBLE) AS cost, CAST(change AS DOUBLE) AS change, share
FROM counting s
WHERE NOT EXISTS (
  SELECT 1 FROM counting t
  WHERE s.currency IS NOT DISTINCT FROM t.currency AND (s.service IS NULL OR s.service = t.service) AND (s.project_id IS NULL OR s.project_id = t.project_id)
    AND (s.region IS NULL OR s.region = t.region) AND (s.label_key IS NULL OR (s.label_key = t.label_key AND s.label_value = t.label_value))
    AND (s.service, s.project_id, s.region, s.label_key) IS DISTINCT FROM (t.service, t.project_id, t.region, t.label_key)
)
