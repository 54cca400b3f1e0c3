-- Sessions per respondent: a gap over 30 minutes starts a new one.
WITH o AS (
    SELECT dj_record_ext_id, createdate,
           lag(createdate) OVER (PARTITION BY dj_record_ext_id ORDER BY createdate) AS prev
    FROM question_answer WHERE createdate IS NOT NULL
), s AS (
    SELECT *, sum(CASE WHEN prev IS NULL OR createdate - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY dj_record_ext_id ORDER BY createdate ROWS UNBOUNDED PRECEDING) AS sid
    FROM o
)
SELECT dj_record_ext_id, min(createdate) AS session_start, max(createdate) AS session_end, count(*) AS answers
FROM s GROUP BY dj_record_ext_id, sid
