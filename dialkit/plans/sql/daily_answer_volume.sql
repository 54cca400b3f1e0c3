-- Answer rows and answering respondents per campaign and calendar day.
SELECT r.dj_id, CAST(qa.createdate AS DATE) AS day, count(*) AS answers,
       count(DISTINCT qa.dj_record_ext_id) AS respondents
FROM question_answer qa
JOIN dj_record_ext e ON e.id = qa.dj_record_ext_id
JOIN dj_record r ON r.id = e.dj_record_id
WHERE qa.createdate IS NOT NULL
GROUP BY r.dj_id, CAST(qa.createdate AS DATE)
