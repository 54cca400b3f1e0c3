-- First to last answer time per respondent with at least two distinct times.
SELECT dj_record_ext_id, min(createdate) AS started, max(createdate) AS ended,
       CAST(floor(epoch(max(createdate)) - epoch(min(createdate))) AS BIGINT) AS seconds,
       count(*) AS answers
FROM question_answer WHERE createdate IS NOT NULL
GROUP BY dj_record_ext_id HAVING count(DISTINCT createdate) >= 2
