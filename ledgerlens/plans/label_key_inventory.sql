-- Label keys in use, with row and value counts and spelling variants.
WITH pairs AS (
  SELECT rid, label.key AS key, label.value AS value
  FROM (SELECT ROW_NUMBER() OVER () AS rid, UNNEST(labels) AS label FROM cost_lines)
),
keys AS (
  SELECT key, COUNT(DISTINCT rid) AS rows, COUNT(DISTINCT value) AS "values",
         lower(regexp_replace(key, '^\s+|\s+$', '', 'g')) AS normalized
  FROM pairs GROUP BY key
)
SELECT key, rows, "values", normalized,
       CASE WHEN key IS NULL THEN 1 ELSE COUNT(*) OVER (PARTITION BY normalized) END AS variants
FROM keys
