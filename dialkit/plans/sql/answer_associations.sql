-- Pairs of answers to two questions that ten respondents of a campaign gave together, against chance.
WITH given AS (
    SELECT DISTINCT r.dj_id, e.id AS respondent, qa.question_id, qa.answer
    FROM question_answer qa
    JOIN dj_record_ext e ON e.id = qa.dj_record_ext_id AND e.archive = false
    JOIN dj_record r ON r.id = e.dj_record_id
    JOIN dj ON dj.id = r.dj_id AND dj.archive = false
    JOIN app ON app.id = dj.app_id AND app.archive = false
    JOIN app_question_staff l ON l.app_id = dj.app_id AND l.question_id = qa.question_id
    JOIN question q ON q.id = qa.question_id AND q.archive = false
    WHERE qa.answer IS NOT NULL
), answering AS (
    SELECT dj_id, count(DISTINCT respondent) AS n FROM given GROUP BY ALL
), singly AS (
    SELECT dj_id, question_id, answer, count(*) AS n FROM given GROUP BY ALL
), together AS (
    SELECT a.dj_id, a.question_id AS question_a, a.answer AS answer_a, b.question_id AS question_b, b.answer AS answer_b,
           count(*) AS respondents
    FROM given a JOIN given b ON a.dj_id = b.dj_id AND a.respondent = b.respondent AND a.question_id < b.question_id
    GROUP BY ALL HAVING count(*) >= 10
)
SELECT t.*, t.respondents::DOUBLE * answering.n / (a.n::DOUBLE * b.n) AS lift
FROM together t
JOIN answering USING (dj_id)
JOIN singly a ON a.dj_id = t.dj_id AND a.question_id = t.question_a AND a.answer = t.answer_a
JOIN singly b ON b.dj_id = t.dj_id AND b.question_id = t.question_b AND b.answer = t.answer_b
