-- Answer rows and respondents choosing each non-empty ';' option per question.
WITH rows AS (
    SELECT row_number() OVER () AS rn, dj_record_ext_id, question_id, answer
    FROM question_answer WHERE answer IS NOT NULL
), toks AS (
    SELECT DISTINCT rn, dj_record_ext_id, question_id, unnest(string_split(answer, ';')) AS token FROM rows
)
SELECT question_id, token, count(*) AS answer_rows, count(DISTINCT dj_record_ext_id) AS respondents
FROM toks WHERE token <> '' GROUP BY question_id, token
