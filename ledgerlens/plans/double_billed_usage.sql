-- Resources billed more than once for the same time: each stretch between two boundaries with every row that covers it.
WITH charged AS (
  SELECT *, row_number() OVER () AS id FROM (
    SELECT DISTINCT * FROM cost_lines WHERE cost > 0 AND usage_end_time > usage_start_time
  )
), spans AS (
  SELECT id, struct_pack(a := billing_account_id, p := project.id, s := sku.id, z := location.zone,
                         l := COALESCE(CAST(to_json(labels) AS VARCHAR), '[]'), c := currency) AS resource,
         epoch_us(usage_start_time) AS s, epoch_us(usage_end_time) AS e, cost
  FROM charged
), points AS (
  SELECT DISTINCT resource, s AS t FROM spans UNION SELECT DISTINCT resource, e FROM spans
), pieces AS (
  SELECT resource, t AS s, lead(t) OVER (PARTITION BY resource ORDER BY t) AS e FROM points
), covered AS (
  SELECT pieces.resource, pieces.s, pieces.e, spans.id, spans.cost / (spans.e - spans.s) AS rate,
         count(*) OVER piece AS running, row_number() OVER (piece ORDER BY spans.cost / (spans.e - spans.s) DESC) AS place
  FROM pieces JOIN spans ON pieces.resource = spans.resource AND spans.s <= pieces.s AND spans.e >= pieces.e
  WINDOW piece AS (PARTITION BY pieces.resource, pieces.s)
)
SELECT resource.a AS billing_account_id, resource.p AS project_id, resource.s AS sku_id, resource.z AS zone, resource.l AS labels, resource.c AS currency,
       COUNT(DISTINCT id) AS rows, SUM(e - s) FILTER (WHERE place = 1) / 3600000000.0 AS overlap_hours,
       SUM(rate * (e - s)) FILTER (WHERE place > 1) AS excess_cost
FROM covered WHERE running > 1 GROUP BY resource
