-- Answers per question, month and answer, with the share of the question's month.
WITH a AS (
    SELECT question_id, strftime(createdate, '%Y_%m') AS month, answer, count(*) AS answers
    FROM question_answer WHERE answer IS NOT NULL AND createdate IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT *, answers / sum(answers) OVER (PARTITION BY question_id, month) AS share FROM a
