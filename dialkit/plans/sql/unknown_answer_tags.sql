-- Non-empty answer tokens with no locale row, with rows and respondents holding them.
WITH rows AS (
    SELECT row_number() OVER () AS rn, dj_record_ext_id, answer
    FROM question_answer WHERE answer IS NOT NULL
), toks AS (
    SELECT DISTINCT rn, dj_record_ext_id, unnest(string_split(answer, ';')) AS token FROM rows
)
SELECT token, count(*) AS answer_rows, count(DISTINCT dj_record_ext_id) AS respondents
FROM toks
WHERE token <> '' AND token NOT IN (SELECT tag FROM question_answer_locale WHERE tag IS NOT NULL)
GROUP BY token
