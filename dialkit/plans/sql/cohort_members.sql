-- Distinct active respondents per campaign, question position and stored answer.
SELECT DISTINCT r.dj_id, q.sort_order, qa.answer, e.id AS dj_record_ext_id
FROM question_answer qa
JOIN question q ON q.id = qa.question_id AND q.archive = false
JOIN dj_record_ext e ON e.id = qa.dj_record_ext_id AND e.archive = false
JOIN dj_record r ON r.id = e.dj_record_id
WHERE q.sort_order IS NOT NULL AND qa.answer IS NOT NULL
