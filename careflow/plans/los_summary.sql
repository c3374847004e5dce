-- LOS statistics by age band, admission type and outcome.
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
),
conformed AS (
    SELECT sno, mrd_no, d_o_a AS d_o_a_dt, d_o_d AS d_o_d_dt, final_los,
           type_of_admission_emergency_opd, outcome_norm, age
    FROM clean_admissions
),
valid_stays AS (
    SELECT * FROM conformed WHERE final_los IS NOT NULL AND final_los >= 0
)
SELECT 'age_band' AS grouping, b.band AS group_value, count(v.final_los) AS count, avg(v.final_los) AS mean,
       quantile_cont(v.final_los, 0.5) AS median, quantile_cont(v.final_los, 0.25) AS q1, quantile_cont(v.final_los, 0.75) AS q3,
       quantile_cont(v.final_los, 0.75) - quantile_cont(v.final_los, 0.25) AS iqr
FROM (SELECT unnest(['0-11','12-17','18-29','30-44','45-59','60-74','75-89','90+']) AS band) b
LEFT JOIN (SELECT final_los, CASE WHEN age >= 0 AND age < 12 THEN '0-11' WHEN age >= 12 AND age < 18 THEN '12-17'
         WHEN age >= 18 AND age < 30 THEN '18-29' WHEN age >= 30 AND age < 45 THEN '30-44'
         WHEN age >= 45 AND age < 60 THEN '45-59' WHEN age >= 60 AND age < 75 THEN '60-74'
         WHEN age >= 75 AND age < 90 THEN '75-89' WHEN age >= 90 AND age < 120 THEN '90+' END AS band FROM valid_stays) v ON v.band = b.band
GROUP BY b.band
UNION ALL
SELECT 'admission_type', coalesce(type_of_admission_emergency_opd, 'Unknown'), count(*), avg(final_los),
       quantile_cont(final_los, 0.5), quantile_cont(final_los, 0.25), quantile_cont(final_los, 0.75),
       quantile_cont(final_los, 0.75) - quantile_cont(final_los, 0.25)
FROM valid_stays GROUP BY 2
UNION ALL
SELECT 'outcome', coalesce(outcome_norm, 'Unknown'), count(*), avg(final_los),
       quantile_cont(final_los, 0.5), quantile_cont(final_los, 0.25), quantile_cont(final_los, 0.75),
       quantile_cont(final_los, 0.75) - quantile_cont(final_los, 0.25)
FROM valid_stays GROUP BY 2
