-- Rows and distinct respondents per question and answer (NULL answer its own group).
SELECT question_id, answer, count(*) AS answers, count(DISTINCT dj_record_ext_id) AS respondents
FROM question_answer GROUP BY question_id, answer
