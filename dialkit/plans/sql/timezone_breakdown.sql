-- Active respondents per campaign and time-zone code.
SELECT r.dj_id, z.code, count(*) AS respondents
FROM dj_record_ext e JOIN dj_record r ON r.id = e.dj_record_id
LEFT JOIN time_zone z ON z.id = e.timezone_id
WHERE e.archive = false
GROUP BY r.dj_id, z.code
