-- Appointment lines whose delivered text fails to parse.
SELECT * FROM (SELECT DISTINCT source_file, line_no, list_filter([
    CASE WHEN scheduledday IS NOT NULL AND (CASE WHEN regexp_full_match(scheduledday, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?') THEN timezone('UTC', coalesce(try_strptime(regexp_replace(replace(scheduledday, 'T', ' '), 'Z$', ''), '%Y-%m-%d %H:%M:%S'), try_strptime(regexp_replace(replace(scheduledday, 'T', ' '), 'Z$', ''), '%Y-%m-%d %H:%M:%S.%f'))) END) IS NULL THEN 'scheduledday_unparsed' END,
    CASE WHEN appointmentday IS NOT NULL AND (CASE WHEN regexp_full_match(appointmentday, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?') THEN timezone('UTC', coalesce(try_strptime(regexp_replace(replace(appointmentday, 'T', ' '), 'Z$', ''), '%Y-%m-%d %H:%M:%S'), try_strptime(regexp_replace(replace(appointmentday, 'T', ' '), 'Z$', ''), '%Y-%m-%d %H:%M:%S.%f'))) END) IS NULL THEN 'appointmentday_unparsed' END,
    CASE WHEN age IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(age, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(age, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL THEN 'age_unparsed' END,
    CASE WHEN no_show IS NOT NULL AND no_show NOT IN ('Yes', 'No') THEN 'no_show_unrecognised' END,
    CASE WHEN (scholarship IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(scholarship, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(scholarship, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL) OR (hipertension IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(hipertension, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(hipertension, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL) OR (diabetes IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(diabetes, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(diabetes, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL) OR (alcoholism IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(alcoholism, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(alcoholism, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL) OR (handcap IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(handcap, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(handcap, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL) OR (sms_received IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(sms_received, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(sms_received, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL) THEN 'indicator_unparsed' END
], lambda x: x IS NOT NULL) AS problems
FROM appointments) WHERE len(problems) > 0
