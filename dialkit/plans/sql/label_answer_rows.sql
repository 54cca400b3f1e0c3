-- Every answer row with the labels of its ';' tokens (see translate_answers).
WITH answers AS (
    SELECT DISTINCT answer FROM question_answer WHERE answer IS NOT NULL
), toks AS (
    SELECT answer, tok, min(pos) AS pos
    FROM (SELECT answer, unnest(string_split(answer, ';')) AS tok,
                 unnest(range(1, len(string_split(answer, ';')) + 1)) AS pos
          FROM answers)
    GROUP BY answer, tok
), labelled AS (
    SELECT t.answer, string_agg(l.rus_text, ', ' ORDER BY t.pos, l.rus_text) AS labels
    FROM toks t JOIN question_answer_locale l ON l.tag = t.tok
    WHERE l.rus_text IS NOT NULL
    GROUP BY t.answer
)
SELECT qa.dj_record_ext_id, qa.question_id, qa.answer, qa.createdate,
       CASE WHEN qa.answer IS NULL THEN NULL ELSE coalesce(l.labels, qa.answer) END AS answer_label
FROM question_answer qa LEFT JOIN labelled l ON l.answer = qa.answer
