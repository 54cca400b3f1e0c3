-- Contacts and respondent stages per campaign, zeros where none.
WITH c AS (SELECT dj_id, count(*) AS contacts FROM dj_record GROUP BY dj_id),
resp AS (
    SELECT r.dj_id, e.id, e.archive, e.cause_codes_id,
           EXISTS (SELECT 1 FROM question_answer qa WHERE qa.dj_record_ext_id = e.id) AS answering
    FROM dj_record_ext e JOIN dj_record r ON r.id = e.dj_record_id
), s AS (
    SELECT dj_id, count(*) AS respondents,
           count(*) FILTER (WHERE archive = false) AS active,
           count(*) FILTER (WHERE archive = false AND answering) AS answering,
           count(*) FILTER (WHERE archive = false AND cause_codes_id = 3) AS done,
           count(*) FILTER (WHERE cause_codes_id = 2) AS blacklisted
    FROM resp GROUP BY dj_id
)
SELECT d.id AS dj_id, coalesce(c.contacts, 0) AS contacts, coalesce(s.respondents, 0) AS respondents,
       coalesce(s.active, 0) AS active, coalesce(s.answering, 0) AS answering,
       coalesce(s.done, 0) AS done, coalesce(s.blacklisted, 0) AS blacklisted
FROM dj d LEFT JOIN c ON c.dj_id = d.id LEFT JOIN s ON s.dj_id = d.id
