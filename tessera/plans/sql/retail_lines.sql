-- Retail data lines (files named part-*) split into fields: trailing CR dropped, commas
-- outside double quotes split, quotes removed, doubled quotes made single, empty fields null.
-- Each registry column is checked against its declared type.
-- One registry column per position; of several names at one position the first wins.
WITH reg AS (
    SELECT dataset, column_position, min(column_name) AS column_name,
           arg_min(data_type, column_name) AS data_type
    FROM retail_registry GROUP BY dataset, column_position
),
reg_n AS (SELECT dataset, count(*) AS n FROM reg GROUP BY dataset),
data_lines AS (
    SELECT dataset, file_name, line_no, line,
           list_transform(
               regexp_extract_all(',' || regexp_replace(line, '\r$', ''), ',("(?:[^"]|"")*"|[^,]*)', 1),
               lambda x: CASE WHEN x = '' THEN NULL
                         WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                              THEN replace(substr(x, 2, length(x) - 2), '""', '"')
                         ELSE x END) AS f
    FROM retail_part_files WHERE starts_with(file_name, 'part-')
),
known_lines AS (
    SELECT d.*, r.n FROM data_lines d JOIN reg_n r USING (dataset)
),
cells AS (
    SELECT dataset, file_name, line_no, unnest(f) AS v, generate_subscripts(f, 1) AS pos
    FROM known_lines WHERE len(f) = n
),
cell_checks AS (
    SELECT c.*, r.data_type,
           CASE lower(trim(coalesce(r.data_type, '')))
                WHEN 'integer' THEN c.v IS NOT NULL AND (NOT regexp_full_match(c.v, '-?[0-9]+') OR TRY_CAST(c.v AS BIGINT) IS NULL)
                WHEN 'float' THEN c.v IS NOT NULL AND (NOT regexp_full_match(c.v, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') OR TRY_CAST(c.v AS DOUBLE) IS NULL)
                WHEN 'timestamp' THEN c.v IS NOT NULL AND (NOT regexp_full_match(c.v, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') OR TRY_CAST(c.v AS TIMESTAMP) IS NULL)
                ELSE false END AS bad
    FROM cells c JOIN reg r ON r.dataset = c.dataset AND r.column_position = c.pos
),
line_status AS (
    SELECT k.dataset, k.file_name, k.line_no, k.line,
           CASE WHEN len(k.f) <> k.n THEN 'field_count'
                WHEN EXISTS (SELECT 1 FROM cell_checks b WHERE b.bad AND b.dataset = k.dataset
                             AND b.file_name = k.file_name AND b.line_no = k.line_no) THEN 'type' END AS reason
    FROM known_lines k
)
