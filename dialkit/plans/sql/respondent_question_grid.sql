-- Active respondents x active questions of their active campaign, answers left-joined.
SELECT d.id AS dj_id, e.id AS dj_record_ext_id, q.id AS question_id, q.sort_order, qa.answer, qa.createdate
FROM dj d
JOIN app_question_staff a ON a.app_id = d.app_id
JOIN question q ON q.id = a.question_id AND q.archive = false
JOIN dj_record r ON r.dj_id = d.id
JOIN dj_record_ext e ON e.dj_record_id = r.id AND e.archive = false
LEFT JOIN question_answer qa ON qa.dj_record_ext_id = e.id AND qa.question_id = q.id
WHERE d.archive = false
