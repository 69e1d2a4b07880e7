-- retail
, per AS (
    SELECT dataset, pos, count(v) AS vals,
           bool_and(v IS NULL OR (regexp_full_match(v, '-?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL)) AS all_int,
           bool_and(v IS NULL OR regexp_full_match(v, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AS all_dec
    FROM cells GROUP BY dataset, pos
)
SELECT r.dataset, CAST(r.column_position AS INTEGER) AS column_position, r.column_name,
       r.data_type AS declared_type,
       CASE WHEN coalesce(p.vals, 0) = 0 THEN 'string' WHEN p.all_int THEN 'bigint'
            WHEN p.all_dec THEN 'double' ELSE 'string' END AS inferred_type
FROM reg r LEFT JOIN per p ON p.dataset = r.dataset AND p.pos = r.column_position
WHERE r.dataset IN (SELECT dataset FROM data_lines)
