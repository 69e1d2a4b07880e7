-- retail
, all_lines AS (
    SELECT p.line_id, d.dataset, d.file_name, d.line_no, d.f, d.n, s.reason
    FROM known_lines d
    JOIN line_status s USING (dataset, file_name, line_no)
    JOIN retail_part_files p USING (dataset, file_name, line_no)
),
corrected_cells AS (
    SELECT line_id, r.data_type, pos,
           CASE WHEN lower(trim(coalesce(r.data_type, ''))) IN ('integer', 'float', 'timestamp') AND v = 'NA' THEN NULL
                ELSE v END AS v
    FROM (SELECT line_id, dataset, pos,
                 CASE WHEN pos = 1 AND starts_with(f[pos], '#') THEN nullif(substr(f[pos], 2), '') ELSE f[pos] END AS v
          FROM (SELECT *, unnest(range(1, n + 1)) AS pos FROM all_lines WHERE reason IS NOT NULL AND len(f) >= n)) c
    JOIN reg r ON r.dataset = c.dataset AND r.column_position = c.pos
),
corrected AS (
    SELECT line_id, list(v ORDER BY pos) AS fields,
           bool_and(v IS NULL OR CASE lower(trim(coalesce(data_type, '')))
                WHEN 'integer' THEN regexp_full_match(v, '-?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL
                WHEN 'float' THEN regexp_full_match(v, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND TRY_CAST(v AS DOUBLE) IS NOT NULL
                WHEN 'timestamp' THEN regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
                                      AND TRY_CAST(v AS TIMESTAMP) IS NOT NULL
                ELSE true END) AS fits
    FROM corrected_cells GROUP BY line_id
)
SELECT line_id, dataset, file_name AS source_file, CAST(line_no AS INTEGER) AS line_no, f AS fields, false AS repaired
FROM all_lines WHERE reason IS NULL
UNION ALL
SELECT line_id, dataset, file_name, CAST(line_no AS INTEGER), c.fields, true
FROM all_lines JOIN corrected c USING (line_id) WHERE c.fits
