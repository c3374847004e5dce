-- Per feed file: header width, data lines, repeats, width errors, missing fields.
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
SELECT h.file_name, h.received_at, CAST(h.header_cells AS INTEGER) AS header_columns,
       CAST(count(d.line_no) AS BIGINT) AS data_lines,
       CAST(count(d.line_no) FILTER (WHERE d.line = p.line) AS BIGINT) AS repeated_lines,
       CAST(count(d.line_no) FILTER (WHERE len(d.cells) <> h.header_cells) AS BIGINT) AS width_errors,
       any_value(list_filter([CASE WHEN coalesce(CASE WHEN list_position(h.names, 'mrd_no') > 0 THEN list_position(h.names, 'mrd_no') END, NULL) IS NULL THEN 'mrd_no' END, CASE WHEN coalesce(CASE WHEN list_position(h.names, 'd_o_a') > 0 THEN list_position(h.names, 'd_o_a') END, CASE WHEN list_position(h.names, 'doa') > 0 THEN list_position(h.names, 'doa') END, CASE WHEN list_position(h.names, 'date_of_admission') > 0 THEN list_position(h.names, 'date_of_admission') END, CASE WHEN list_position(h.names, 'admission_date') > 0 THEN list_position(h.names, 'admission_date') END, NULL) IS NULL THEN 'd_o_a' END, CASE WHEN coalesce(CASE WHEN list_position(h.names, 'd_o_d') > 0 THEN list_position(h.names, 'd_o_d') END, CASE WHEN list_position(h.names, 'dod') > 0 THEN list_position(h.names, 'dod') END, CASE WHEN list_position(h.names, 'date_of_discharge') > 0 THEN list_position(h.names, 'date_of_discharge') END, CASE WHEN list_position(h.names, 'discharge_date') > 0 THEN list_position(h.names, 'discharge_date') END, NULL) IS NULL THEN 'd_o_d' END, CASE WHEN coalesce(CASE WHEN list_position(h.names, 'age') > 0 THEN list_position(h.names, 'age') END, NULL) IS NULL THEN 'age' END, CASE WHEN coalesce(CASE WHEN list_position(h.names, 'gender') > 0 THEN list_position(h.names, 'gender') END, NULL) IS NULL THEN 'gender' END, CASE WHEN coalesce(CASE WHEN list_position(h.names, 'type_of_admission_emergency_opd') > 0 THEN list_position(h.names, 'type_of_admission_emergency_opd') END, NULL) IS NULL THEN 'type_of_admission_emergency_opd' END, CASE WHEN coalesce(CASE WHEN list_position(h.names, 'duration_of_stay') > 0 THEN list_position(h.names, 'duration_of_stay') END, CASE WHEN list_position(h.names, 'duration') > 0 THEN list_position(h.names, 'duration') END, NULL) IS NULL THEN 'duration_of_stay' END, CASE WHEN coalesce(CASE WHEN list_position(h.names, 'outcome') > 0 THEN list_position(h.names, 'outcome') END, CASE WHEN list_position(h.names, 'disposition') > 0 THEN list_position(h.names, 'disposition') END, NULL) IS NULL THEN 'outcome' END], lambda x: x IS NOT NULL)) AS missing_fields
FROM feed_head h LEFT JOIN feed_data d ON d.file_name = h.file_name
LEFT JOIN feed_lines p ON p.file_name = d.file_name AND p.line_no = d.line_no - 1
GROUP BY h.file_name, h.received_at, h.header_cells
