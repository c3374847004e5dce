-- Per admission type: series history and a 14-day flat forecast.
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
series_events AS (
    SELECT type_of_admission_emergency_opd AS k, d_o_a_dt AS day, 1 AS delta FROM conformed WHERE d_o_a_dt IS NOT NULL
    UNION ALL
    SELECT type_of_admission_emergency_opd AS k, CAST(d_o_d_dt + INTERVAL 1 DAY AS DATE) AS day, -1 AS delta FROM conformed WHERE d_o_d_dt IS NOT NULL
),
series_bounds AS (
    SELECT k, min(day) AS lo, max(day) AS hi FROM series_events GROUP BY k
),
series_days AS (
    SELECT k, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM series_bounds
),
series_net AS (
    SELECT k, day, sum(delta) AS net FROM series_events GROUP BY k, day
),
series AS (
    SELECT d.k, d.day,
           CAST(greatest(sum(coalesce(n.net, 0)) OVER (PARTITION BY d.k ORDER BY d.day
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS BIGINT) AS occupied_beds
    FROM series_days d LEFT JOIN series_net n ON d.k IS NOT DISTINCT FROM n.k AND d.day = n.day
),
ma AS (
    SELECT k, day, occupied_beds,
           CASE WHEN count(occupied_beds) OVER w >= 3 THEN avg(occupied_beds) OVER w END AS moving_avg,
           row_number() OVER (PARTITION BY k ORDER BY day DESC) AS from_end
    FROM series WINDOW w AS (PARTITION BY k ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
),
fc AS (
    SELECT k, max(day) AS last_day,
           coalesce(greatest(arg_max(moving_avg, day) FILTER (WHERE moving_avg IS NOT NULL), 0.0),
                    avg(occupied_beds) FILTER (WHERE from_end <= 7)) AS f
    FROM ma GROUP BY k
)
SELECT k AS admission_type, day AS "Date", CAST(occupied_beds AS DOUBLE) AS Actual, CAST(NULL AS DOUBLE) AS Forecast FROM series
UNION ALL
SELECT k, CAST(last_day + INTERVAL (s) DAY AS DATE), NULL, f FROM fc, (SELECT unnest(range(1, 15)) AS s)
