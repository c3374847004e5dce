-- Observed days with key and calendar parts.
WITH appointment_values AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(scheduledday, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?') THEN timezone('UTC', coalesce(try_strptime(regexp_replace(replace(scheduledday, 'T', ' '), 'Z$', ''), '%Y-%m-%d %H:%M:%S'), try_strptime(regexp_replace(replace(scheduledday, 'T', ' '), 'Z$', ''), '%Y-%m-%d %H:%M:%S.%f'))) END AS scheduledday,
        CASE WHEN regexp_full_match(appointmentday, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?') THEN timezone('UTC', coalesce(try_strptime(regexp_replace(replace(appointmentday, 'T', ' '), 'Z$', ''), '%Y-%m-%d %H:%M:%S'), try_strptime(regexp_replace(replace(appointmentday, 'T', ' '), 'Z$', ''), '%Y-%m-%d %H:%M:%S.%f'))) END AS appointmentday,
        CASE WHEN regexp_full_match(regexp_replace(age, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(age, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS age,
        CASE WHEN regexp_full_match(regexp_replace(scholarship, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(scholarship, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS scholarship,
        CASE WHEN regexp_full_match(regexp_replace(hipertension, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(hipertension, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS hipertension,
        CASE WHEN regexp_full_match(regexp_replace(diabetes, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(diabetes, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS diabetes,
        CASE WHEN regexp_full_match(regexp_replace(alcoholism, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(alcoholism, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS alcoholism,
        CASE WHEN regexp_full_match(regexp_replace(handcap, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(handcap, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS handcap,
        CASE WHEN regexp_full_match(regexp_replace(sms_received, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(sms_received, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS sms_received
    )
    FROM appointments
),
appointment_typed AS (
    SELECT *,
        CAST(floor((epoch_us(appointmentday) - epoch_us(scheduledday)) / 86400000000.0) AS BIGINT) AS waitingdays,
        CASE WHEN no_show = 'No' THEN 0.0 WHEN no_show = 'Yes' THEN 1.0 END AS no_show_flag
    FROM appointment_values
),
clean_appointments AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY patientid, appointmentid
                                     ORDER BY extracted_at, source_file, line_no) AS _rn
        FROM appointment_typed
    ) WHERE _rn = 1
),
admission_values AS (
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
observed AS (
    SELECT CAST(timezone('UTC', scheduledday) AS DATE) AS d FROM clean_appointments
    UNION SELECT CAST(timezone('UTC', appointmentday) AS DATE) FROM clean_appointments
    UNION SELECT d_o_a FROM clean_admissions
    UNION SELECT d_o_d FROM clean_admissions
),
observed_days AS (SELECT DISTINCT d FROM observed WHERE d IS NOT NULL)
SELECT d AS Date, CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS DateKey, CAST(year(d) AS INTEGER) AS Year, CAST(month(d) AS INTEGER) AS Month, CAST(day(d) AS INTEGER) AS Day, dayname(d) AS Weekday FROM observed_days
