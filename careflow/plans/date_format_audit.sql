-- Date text patterns per extract file and column, and how many parse.
WITH stacked AS (
    SELECT source_file, 'd_o_a' AS column_name, d_o_a AS t FROM admissions
    UNION ALL SELECT source_file, 'd_o_d', d_o_d FROM admissions
)
SELECT source_file, column_name,
       CASE WHEN t IS NULL THEN 'null' WHEN regexp_full_match(t, '\d{1,2}/\d{1,2}/\d{4}') THEN 'day_first'
            WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}') THEN 'iso' ELSE 'other' END AS pattern,
       count(*) AS rows, count(CASE WHEN regexp_full_match(t, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(t, '%d/%m/%Y') AS DATE) WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(t, '%Y-%m-%d') AS DATE) END) AS parsed
FROM stacked GROUP BY 1, 2, 3
