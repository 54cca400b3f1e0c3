-- Share of each active campaign's active respondents answering each of its active questions.
WITH cq AS (
    SELECT DISTINCT d.id AS dj_id, q.id AS question_id
    FROM dj d JOIN app_question_staff a ON a.app_id = d.app_id
    JOIN question q ON q.id = a.question_id AND q.archive = false
    WHERE d.archive = false
), resp AS (
    SELECT e.id AS rid, r.dj_id FROM dj_record_ext e JOIN dj_record r ON r.id = e.dj_record_id
    WHERE e.archive = false
), active AS (
    SELECT dj_id, count(*) AS n FROM resp GROUP BY dj_id
), answered AS (
    SELECT resp.dj_id, qa.question_id, count(DISTINCT resp.rid) AS n
    FROM resp JOIN question_answer qa ON qa.dj_record_ext_id = resp.rid
    WHERE qa.answer IS NOT NULL GROUP BY resp.dj_id, qa.question_id
)
SELECT cq.dj_id, cq.question_id, coalesce(a.n, 0) AS active_respondents, coalesce(w.n, 0) AS answered,
       CASE WHEN coalesce(a.n, 0) > 0 THEN coalesce(w.n, 0) / a.n END AS rate
FROM cq LEFT JOIN active a ON a.dj_id = cq.dj_id
LEFT JOIN answered w ON w.dj_id = cq.dj_id AND w.question_id = cq.question_id
