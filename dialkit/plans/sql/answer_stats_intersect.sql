-- Answers to the sort_order 4 question of campaign 1007 among the respondents
-- in cohort 2 INTERSECT cohort 1, where cohort i answered the tag of label i
-- ('Да', 'От 25 до 34 лет') to an active question of sort_order i.
WITH tags AS (
    SELECT coalesce((SELECT tag FROM question_answer_locale WHERE rus_text = 'Да'), '') AS t1,
           coalesce((SELECT tag FROM question_answer_locale WHERE rus_text = 'От 25 до 34 лет'), '') AS t2
), c1 AS (
    SELECT DISTINCT e.id AS rid
    FROM question_answer qa
    JOIN question q ON q.id = qa.question_id AND q.archive = false
    JOIN dj_record_ext e ON e.id = qa.dj_record_ext_id AND e.archive = false
    JOIN dj_record r ON r.id = e.dj_record_id
    WHERE r.dj_id = 1007 AND q.sort_order = 1 AND qa.answer = (SELECT t1 FROM tags)
), c2 AS (
    SELECT DISTINCT e.id AS rid
    FROM question_answer qa
    JOIN question q ON q.id = qa.question_id AND q.archive = false
    JOIN dj_record_ext e ON e.id = qa.dj_record_ext_id AND e.archive = false
    JOIN dj_record r ON r.id = e.dj_record_id
    WHERE r.dj_id = 1007 AND q.sort_order = 2 AND qa.answer = (SELECT t2 FROM tags)
), members AS (
    SELECT rid FROM c2 INTERSECT SELECT rid FROM c1
), grouped AS (
    SELECT min(q.id) AS id, d.id AS dj_id, q.descr, max(q.sort_order) AS q_number,
           count(qa.answer) AS answers_count, qa.answer
    FROM question q
    JOIN app_question_staff a ON a.question_id = q.id
    JOIN dj d ON d.app_id = a.app_id AND d.archive = false AND d.id = 1007
    JOIN dj_record r ON r.dj_id = d.id
    JOIN dj_record_ext e ON e.dj_record_id = r.id AND e.archive = false AND e.id IN (SELECT rid FROM members)
    LEFT JOIN question_answer qa ON qa.dj_record_ext_id = e.id AND qa.question_id = q.id
    WHERE q.archive = false AND q.sort_order = 4
    GROUP BY q.descr, d.id, qa.answer
)
SELECT g.id, g.dj_id, g.descr, g.q_number, g.answers_count,
       CASE WHEN l.tag IS NULL THEN NULL ELSE coalesce(l.label, l.tag) END AS answer_name,
       g.answer
FROM grouped g
LEFT JOIN (SELECT tag, max(rus_text) AS label FROM question_answer_locale GROUP BY tag) l ON l.tag = g.answer
