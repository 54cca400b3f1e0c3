-- Distinct answers with the labels of the locale rows whose tag is one of
-- their ';' tokens, ordered by first token position then label.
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
SELECT a.answer, coalesce(l.labels, a.answer) AS answer_label
FROM answers a LEFT JOIN labelled l ON l.answer = a.answer
