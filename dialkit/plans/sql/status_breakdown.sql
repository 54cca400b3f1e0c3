-- Respondents and active respondents per campaign and call status.
SELECT r.dj_id, e.cause_codes_id, count(*) AS respondents,
       count(*) FILTER (WHERE e.archive = false) AS active
FROM dj_record_ext e JOIN dj_record r ON r.id = e.dj_record_id
GROUP BY r.dj_id, e.cause_codes_id
