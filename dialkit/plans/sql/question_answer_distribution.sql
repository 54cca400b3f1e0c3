-- Answer counts and shares per campaign, question and answer over active respondents.
WITH rows AS (
    SELECT r.dj_id, qa.question_id, qa.answer, qa.dj_record_ext_id
    FROM question_answer qa
    JOIN dj_record_ext e ON e.id = qa.dj_record_ext_id AND e.archive = false
    JOIN dj_record r ON r.id = e.dj_record_id
    WHERE qa.answer IS NOT NULL
), agg AS (
    SELECT dj_id, question_id, answer, count(*) AS answers, count(DISTINCT dj_record_ext_id) AS respondents
    FROM rows GROUP BY dj_id, question_id, answer
)
SELECT *, answers / sum(answers) OVER (PARTITION BY dj_id, question_id) AS share FROM agg
