-- Clean admissions failing validation, with their reasons in check order.
WITH admission_values AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(d_o_a, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(d_o_a, '%d/%m/%Y') AS DATE) WHEN regexp_full_match(d_o_a, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(d_o_a, '%Y-%m-%d') AS DATE) END AS d_o_a,
        CASE WHEN regexp_full_match(d_o_d, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(d_o_d, '%d/%m/%Y') AS DATE) WHEN regexp_full_match(d_o_d, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(d_o_d, '%Y-%m-%d') AS DATE) END AS d_o_d,
        CASE WHEN regexp_full_match(regexp_replace(age, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(age, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS age,
        upper(regexp_replace(gender, '^\s+|\s+$', '', 'g')) AS gender
    )
    FROM admissions
),
admission_typed AS (
    SELECT *,
        CAST(d_o_d - d_o_a AS DOUBLE) AS computed_los,
        coalesce(CASE WHEN regexp_full_match(regexp_replace(duration_of_stay, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(duration_of_stay, '^\s+|\s+$', '', 'g') AS DOUBLE) END, CAST(d_o_d - d_o_a AS DOUBLE)) AS final_los,
        CASE upper(regexp_replace(outcome, '^\s+|\s+$', '', 'g'))
            WHEN 'EXPIRY' THEN 'DEATH'
            WHEN 'DISCHARGE' THEN 'DISCHARGED'
            WHEN 'DAMA' THEN 'LEFT_AGAINST_ADVICE'
            WHEN 'LAMA' THEN 'LEFT_AGAINST_ADVICE'
            ELSE upper(regexp_replace(outcome, '^\s+|\s+$', '', 'g'))
        END AS outcome_norm
    FROM admission_values
),
clean_admissions AS (
    SELECT DISTINCT * FROM admission_typed
)
SELECT sno, source_file, list_filter([
    CASE WHEN d_o_a IS NULL THEN 'admit_date_missing' END,
    CASE WHEN final_los IS NULL THEN 'los_missing' END,
    CASE WHEN final_los < 0 THEN 'los_negative' END], lambda x: x IS NOT NULL) AS reasons
FROM clean_admissions
WHERE d_o_a IS NULL OR final_los IS NULL OR final_los < 0
