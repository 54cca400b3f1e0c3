-- Active campaigns with more than twenty named active question links.
SELECT d.id AS dj_id, d.app_id, count(*) AS links, count(q.name) AS named, count(q.name) - 20 AS slots_lost
FROM dj d JOIN app_question_staff a ON a.app_id = d.app_id
JOIN question q ON q.id = a.question_id AND q.archive = false
WHERE d.archive = false
GROUP BY d.id, d.app_id HAVING count(q.name) > 20
