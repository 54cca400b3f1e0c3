-- Questionnaire positions shared by several active questions, or missing.
WITH linked AS (
    SELECT DISTINCT a.app_id, q.id, q.sort_order
    FROM app_question_staff a JOIN question q ON q.id = a.question_id AND q.archive = false
)
SELECT app_id, sort_order, count(*) AS questions, min(id) AS min_id, max(id) AS max_id
FROM linked GROUP BY app_id, sort_order
HAVING count(*) >= 2 OR sort_order IS NULL
