-- Feed data lines as header-named cells.
WITH feed_head AS (
    SELECT file_name, received_at,
           list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
               lambda c: trim(regexp_replace(lower(CASE WHEN length(c) >= 2 AND starts_with(c, '"') AND ends_with(c, '"') THEN replace(c[2:-2], '""', '"') ELSE c END), '[^0-9a-z]+', '_', 'g'), '_')) AS names,
           len(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)) AS header_cells
    FROM feed_lines WHERE line_no = 1
),
feed_data AS (
    SELECT file_name, line_no, line,
           list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
               lambda c: CASE WHEN CASE WHEN length(c) >= 2 AND starts_with(c, '"') AND ends_with(c, '"') THEN replace(c[2:-2], '""', '"') ELSE c END IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CASE WHEN length(c) >= 2 AND starts_with(c, '"') AND ends_with(c, '"') THEN replace(c[2:-2], '""', '"') ELSE c END END) AS cells
    FROM feed_lines WHERE line_no > 1 AND line <> ''
)
SELECT d.file_name, d.line_no, h.names[i] AS column_name, d.cells[i] AS value
FROM feed_data d JOIN feed_head h USING (file_name), LATERAL (SELECT unnest(range(1, len(h.names) + 1)) AS i)
