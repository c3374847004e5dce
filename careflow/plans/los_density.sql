-- Capped LOS per type and outcome: summary values and a 100-point Gaussian density.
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
),
cap AS (SELECT coalesce(quantile_cont(final_los, 0.95), 0.0) AS c FROM valid_stays),
capped AS (
    SELECT 'admission_type' AS grouping, coalesce(type_of_admission_emergency_opd, 'Unknown') AS group_value, least(final_los, (SELECT c FROM cap)) AS v FROM valid_stays
    UNION ALL
    SELECT 'outcome', coalesce(outcome_norm, 'Unknown'), least(final_los, (SELECT c FROM cap)) FROM valid_stays
),
stats AS (
    SELECT grouping, group_value, count(*) AS n, avg(v) AS mean, quantile_cont(v, 0.5) AS median, min(v) AS mn, max(v) AS mx,
           stddev_samp(v) * pow(count(*), -0.2) AS h
    FROM capped GROUP BY 1, 2
),
grid AS (
    SELECT s.*, i AS point_index, s.mn + i * (s.mx - s.mn) / 99.0 AS x
    FROM stats s, (SELECT unnest(range(0, 100)) AS i)
),
dens AS (
    SELECT g.grouping, g.group_value, g.point_index,
           sum(exp(-0.5 * ((g.x - c.v) / g.h) * ((g.x - c.v) / g.h))) / sqrt(2 * pi()) / any_value(g.n * g.h) AS density
    FROM grid g JOIN capped c ON g.grouping = c.grouping AND g.group_value = c.group_value
    WHERE g.n >= 2 AND g.h > 0
    GROUP BY 1, 2, 3
)
SELECT g.grouping, g.group_value, CAST(g.point_index AS INTEGER) AS point_index, g.x, d.density,
       g.n, g.mean, g.median, g.mn AS min, g.mx AS max
FROM grid g LEFT JOIN dens d ON g.grouping = d.grouping AND g.group_value = d.group_value AND g.point_index = d.point_index
