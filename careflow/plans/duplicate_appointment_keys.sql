-- Appointment keys delivered more than once.
SELECT patientid, appointmentid, count(*) AS rows,
       count(DISTINCT (gender, scheduledday, appointmentday, age, neighbourhood, scholarship, hipertension, diabetes,
                       alcoholism, handcap, sms_received, no_show)) AS variants,
       arg_min(source_file, (extracted_at, source_file, line_no)) AS kept_file,
       arg_min(line_no, (extracted_at, source_file, line_no)) AS kept_line
FROM appointments GROUP BY 1, 2 HAVING count(*) > 1
