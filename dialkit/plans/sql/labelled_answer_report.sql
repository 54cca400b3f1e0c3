-- Labelled answer counts per active campaign, active question and raw answer
-- over the full grid of active respondents x questions.
WITH grid AS (
    SELECT d.id AS dj_id, q.id AS question_id, qa.answer
    FROM dj d
    JOIN app_question_staff a ON a.app_id = d.app_id
    JOIN question q ON q.id = a.question_id AND q.archive = false
    JOIN dj_record r ON r.dj_id = d.id
    JOIN dj_record_ext e ON e.dj_record_id = r.id AND e.archive = false
    LEFT JOIN question_answer qa ON qa.dj_record_ext_id = e.id AND qa.question_id = q.id
    WHERE d.archive = false
), grouped AS (
    SELECT dj_id, question_id, answer, count(answer) AS answers_count
    FROM grid GROUP BY dj_id, question_id, answer
)
SELECT g.dj_id, g.question_id, g.answer, g.answers_count,
       CASE WHEN l.tag IS NULL THEN NULL ELSE coalesce(l.label, l.tag) END AS answer_name
FROM grouped g
LEFT JOIN (SELECT tag, max(rus_text) AS label FROM question_answer_locale GROUP BY tag) l ON l.tag = g.answer
