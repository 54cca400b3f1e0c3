-- Latest answer per respondent and question: latest createdate (NULL earliest), then greatest answer.
SELECT dj_record_ext_id, question_id, answer, createdate FROM (
    SELECT *, row_number() OVER (PARTITION BY dj_record_ext_id, question_id
                                 ORDER BY createdate DESC NULLS LAST, answer DESC NULLS LAST) AS rn
    FROM question_answer)
WHERE rn = 1
