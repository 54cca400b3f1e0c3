-- Interviews in which every question of the campaign has an answer, and when the last of them was first answered.
WITH asked AS (
    SELECT DISTINCT dj.id AS dj_id, q.id AS question_id
    FROM dj
    JOIN app ON app.id = dj.app_id AND app.archive = false
    JOIN app_question_staff l ON l.app_id = dj.app_id
    JOIN question q ON q.id = l.question_id AND q.archive = false
    WHERE dj.archive = false
), firsts AS (
    SELECT dj_record_ext_id, question_id, min(createdate) AS answered_at
    FROM question_answer WHERE answer IS NOT NULL AND createdate IS NOT NULL GROUP BY ALL
)
SELECT e.id AS dj_record_ext_id, r.dj_id, count(*) AS questions, max(f.answered_at) AS completed_at
FROM dj_record_ext e
JOIN dj_record r ON r.id = e.dj_record_id
JOIN asked a ON a.dj_id = r.dj_id
LEFT JOIN firsts f ON f.dj_record_ext_id = e.id AND f.question_id = a.question_id
WHERE e.archive = false
GROUP BY e.id, r.dj_id HAVING count(*) = count(f.answered_at)
