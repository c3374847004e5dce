-- Feed data lines mapped to canonical admission fields and cleaned.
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
),
feed_fields AS (
    SELECT d.file_name, d.line_no,
        d.cells[coalesce(CASE WHEN list_position(h.names, 'mrd_no') > 0 THEN list_position(h.names, 'mrd_no') END, NULL)] AS mrd_no,
        d.cells[coalesce(CASE WHEN list_position(h.names, 'd_o_a') > 0 THEN list_position(h.names, 'd_o_a') END, CASE WHEN list_position(h.names, 'doa') > 0 THEN list_position(h.names, 'doa') END, CASE WHEN list_position(h.names, 'date_of_admission') > 0 THEN list_position(h.names, 'date_of_admission') END, CASE WHEN list_position(h.names, 'admission_date') > 0 THEN list_position(h.names, 'admission_date') END, NULL)] AS d_o_a,
        d.cells[coalesce(CASE WHEN list_position(h.names, 'd_o_d') > 0 THEN list_position(h.names, 'd_o_d') END, CASE WHEN list_position(h.names, 'dod') > 0 THEN list_position(h.names, 'dod') END, CASE WHEN list_position(h.names, 'date_of_discharge') > 0 THEN list_position(h.names, 'date_of_discharge') END, CASE WHEN list_position(h.names, 'discharge_date') > 0 THEN list_position(h.names, 'discharge_date') END, NULL)] AS d_o_d,
        d.cells[coalesce(CASE WHEN list_position(h.names, 'age') > 0 THEN list_position(h.names, 'age') END, NULL)] AS age,
        d.cells[coalesce(CASE WHEN list_position(h.names, 'gender') > 0 THEN list_position(h.names, 'gender') END, NULL)] AS gender,
        d.cells[coalesce(CASE WHEN list_position(h.names, 'type_of_admission_emergency_opd') > 0 THEN list_position(h.names, 'type_of_admission_emergency_opd') END, NULL)] AS type_of_admission_emergency_opd,
        d.cells[coalesce(CASE WHEN list_position(h.names, 'duration_of_stay') > 0 THEN list_position(h.names, 'duration_of_stay') END, CASE WHEN list_position(h.names, 'duration') > 0 THEN list_position(h.names, 'duration') END, NULL)] AS duration_of_stay,
        d.cells[coalesce(CASE WHEN list_position(h.names, 'outcome') > 0 THEN list_position(h.names, 'outcome') END, CASE WHEN list_position(h.names, 'disposition') > 0 THEN list_position(h.names, 'disposition') END, NULL)] AS outcome
    FROM feed_data d JOIN feed_head h USING (file_name)
)
SELECT file_name, line_no, mrd_no, CASE WHEN regexp_full_match(d_o_a, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(d_o_a, '%d/%m/%Y') AS DATE) WHEN regexp_full_match(d_o_a, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(d_o_a, '%Y-%m-%d') AS DATE) END AS d_o_a, CASE WHEN regexp_full_match(d_o_d, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(d_o_d, '%d/%m/%Y') AS DATE) WHEN regexp_full_match(d_o_d, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(d_o_d, '%Y-%m-%d') AS DATE) END AS d_o_d,
       CASE WHEN regexp_full_match(regexp_replace(age, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(age, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS age, upper(regexp_replace(gender, '^\s+|\s+$', '', 'g')) AS gender, type_of_admission_emergency_opd,
       CAST(CASE WHEN regexp_full_match(d_o_d, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(d_o_d, '%d/%m/%Y') AS DATE) WHEN regexp_full_match(d_o_d, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(d_o_d, '%Y-%m-%d') AS DATE) END - CASE WHEN regexp_full_match(d_o_a, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(d_o_a, '%d/%m/%Y') AS DATE) WHEN regexp_full_match(d_o_a, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(d_o_a, '%Y-%m-%d') AS DATE) END AS DOUBLE) AS computed_los,
       coalesce(CASE WHEN regexp_full_match(regexp_replace(duration_of_stay, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(duration_of_stay, '^\s+|\s+$', '', 'g') AS DOUBLE) END, CAST(CASE WHEN regexp_full_match(d_o_d, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(d_o_d, '%d/%m/%Y') AS DATE) WHEN regexp_full_match(d_o_d, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(d_o_d, '%Y-%m-%d') AS DATE) END - CASE WHEN regexp_full_match(d_o_a, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(d_o_a, '%d/%m/%Y') AS DATE) WHEN regexp_full_match(d_o_a, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(d_o_a, '%Y-%m-%d') AS DATE) END AS DOUBLE)) AS final_los,
       CASE upper(regexp_replace(outcome, '^\s+|\s+$', '', 'g')) WHEN 'EXPIRY' THEN 'DEATH' WHEN 'DISCHARGE' THEN 'DISCHARGED'
            WHEN 'DAMA' THEN 'LEFT_AGAINST_ADVICE' WHEN 'LAMA' THEN 'LEFT_AGAINST_ADVICE' ELSE upper(regexp_replace(outcome, '^\s+|\s+$', '', 'g')) END AS outcome_norm
FROM feed_fields
