-- Answer matrix, one row per cell: respondents x their active campaign's
-- active questions (links repeat), answers left-joined, 20 positional slots.
WITH cq AS (
    SELECT d.id AS dj_id, q.id AS question_id, q.name, q.sort_order, q.modifydate AS q_modifydate,
           regexp_replace(q.name, '[^0-9]', '', 'g') AS digits
    FROM dj d
    JOIN app_question_staff a ON a.app_id = d.app_id
    JOIN question q ON q.id = a.question_id
    WHERE d.archive = false AND q.archive = false
), cqn AS (
    SELECT *,
           CASE WHEN digits IS NULL OR digits = '' THEN -1
                WHEN ltrim(digits, '0') = '' THEN 0
                WHEN length(ltrim(digits, '0')) > 10 THEN -1
                WHEN CAST(ltrim(digits, '0') AS BIGINT) > 2147483647 THEN -1
                ELSE CAST(ltrim(digits, '0') AS BIGINT) END AS qnumber
    FROM cq
), resp AS (
    SELECT e.id AS rid, r.dj_id
    FROM dj_record_ext e JOIN dj_record r ON r.id = e.dj_record_id
    WHERE e.archive = false
), cells AS (
    SELECT resp.dj_id, resp.rid, c.question_id, c.name, c.sort_order, c.qnumber, c.q_modifydate,
           qa.answer, qa.createdate
    FROM resp
    JOIN cqn c ON c.dj_id = resp.dj_id
    LEFT JOIN question_answer qa ON qa.dj_record_ext_id = resp.rid AND qa.question_id = c.question_id
), numbered AS (
    SELECT *,
           CASE WHEN name IS NOT NULL THEN
               sum(CASE WHEN name IS NOT NULL THEN 1 ELSE 0 END) OVER (
                   PARTITION BY rid
                   ORDER BY sort_order NULLS LAST, qnumber, question_id, createdate NULLS LAST, answer NULLS LAST
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           END AS pos,
           max(CASE WHEN name IS NOT NULL THEN 1 ELSE 0 END) OVER (PARTITION BY rid) AS has_named
    FROM cells
)
SELECT dj_id, CAST(rid AS VARCHAR) AS dj_record_ext_id,
       max(CASE WHEN pos = 1 THEN answer END) OVER (PARTITION BY rid) AS q1,
       max(CASE WHEN pos = 2 THEN answer END) OVER (PARTITION BY rid) AS q2,
       max(CASE WHEN pos = 3 THEN answer END) OVER (PARTITION BY rid) AS q3,
       max(CASE WHEN pos = 4 THEN answer END) OVER (PARTITION BY rid) AS q4,
       max(CASE WHEN pos = 5 THEN answer END) OVER (PARTITION BY rid) AS q5,
       max(CASE WHEN pos = 6 THEN answer END) OVER (PARTITION BY rid) AS q6,
       max(CASE WHEN pos = 7 THEN answer END) OVER (PARTITION BY rid) AS q7,
       max(CASE WHEN pos = 8 THEN answer END) OVER (PARTITION BY rid) AS q8,
       max(CASE WHEN pos = 9 THEN answer END) OVER (PARTITION BY rid) AS q9,
       max(CASE WHEN pos = 10 THEN answer END) OVER (PARTITION BY rid) AS q10,
       max(CASE WHEN pos = 11 THEN answer END) OVER (PARTITION BY rid) AS q11,
       max(CASE WHEN pos = 12 THEN answer END) OVER (PARTITION BY rid) AS q12,
       max(CASE WHEN pos = 13 THEN answer END) OVER (PARTITION BY rid) AS q13,
       max(CASE WHEN pos = 14 THEN answer END) OVER (PARTITION BY rid) AS q14,
       max(CASE WHEN pos = 15 THEN answer END) OVER (PARTITION BY rid) AS q15,
       max(CASE WHEN pos = 16 THEN answer END) OVER (PARTITION BY rid) AS q16,
       max(CASE WHEN pos = 17 THEN answer END) OVER (PARTITION BY rid) AS q17,
       max(CASE WHEN pos = 18 THEN answer END) OVER (PARTITION BY rid) AS q18,
       max(CASE WHEN pos = 19 THEN answer END) OVER (PARTITION BY rid) AS q19,
       max(CASE WHEN pos = 20 THEN answer END) OVER (PARTITION BY rid) AS q20,
       CASE WHEN createdate IS NULL THEN q_modifydate
            WHEN q_modifydate IS NULL THEN createdate
            ELSE greatest(createdate, q_modifydate) END AS modifydate
FROM numbered
WHERE has_named = 1
