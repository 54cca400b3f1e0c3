-- Active respondents per campaign by their number of answer rows (0 included).
WITH n AS (
    SELECT r.dj_id, e.id, (SELECT count(*) FROM question_answer qa WHERE qa.dj_record_ext_id = e.id) AS answer_rows
    FROM dj_record_ext e JOIN dj_record r ON r.id = e.dj_record_id
    WHERE e.archive = false
)
SELECT dj_id, answer_rows, count(*) AS respondents FROM n GROUP BY dj_id, answer_rows
