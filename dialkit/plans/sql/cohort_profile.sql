-- Answer counts of every sort-ordered question of campaign 1007 among its
-- active respondents who answered 'Да' at position 1 and 'От 25 до 34 лет' at 2.
WITH tags AS (
    SELECT coalesce((SELECT tag FROM question_answer_locale WHERE rus_text = 'Да'), '') AS t1,
           coalesce((SELECT tag FROM question_answer_locale WHERE rus_text = 'От 25 до 34 лет'), '') AS t2
), hits AS (
    SELECT e.id AS rid, q.sort_order, qa.answer
    FROM question_answer qa
    JOIN question q ON q.id = qa.question_id AND q.archive = false
    JOIN dj_record_ext e ON e.id = qa.dj_record_ext_id AND e.archive = false
    JOIN dj_record r ON r.id = e.dj_record_id
    WHERE r.dj_id = 1007
), members AS (
    SELECT rid FROM hits WHERE sort_order = 1 AND answer = (SELECT t1 FROM tags)
    INTERSECT
    SELECT rid FROM hits WHERE sort_order = 2 AND answer = (SELECT t2 FROM tags)
), grouped AS (
    SELECT q.sort_order AS q_number, q.descr, qa.answer, min(q.id) AS id, count(qa.answer) AS answers_count
    FROM question q
    JOIN app_question_staff a ON a.question_id = q.id
    JOIN dj d ON d.app_id = a.app_id AND d.archive = false AND d.id = 1007
    JOIN dj_record r ON r.dj_id = d.id
    JOIN dj_record_ext e ON e.dj_record_id = r.id AND e.archive = false AND e.id IN (SELECT rid FROM members)
    LEFT JOIN question_answer qa ON qa.dj_record_ext_id = e.id AND qa.question_id = q.id
    WHERE q.archive = false AND q.sort_order IS NOT NULL
    GROUP BY q.sort_order, q.descr, qa.answer
)
SELECT g.q_number, g.descr, g.answer, g.id, g.answers_count,
       CASE WHEN l.tag IS NULL THEN NULL ELSE coalesce(l.label, l.tag) END AS answer_name
FROM grouped g
LEFT JOIN (SELECT tag, max(rus_text) AS label FROM question_answer_locale GROUP BY tag) l ON l.tag = g.answer
