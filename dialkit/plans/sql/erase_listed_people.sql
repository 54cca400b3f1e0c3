WITH gone AS (SELECT id, dj_id FROM dj_record WHERE phone IN (SELECT phone FROM black_list WHERE phone IS NOT NULL)),
called AS (SELECT e.id, e.dj_record_id FROM dj_record_ext e SEMI JOIN gone g ON e.dj_record_id = g.id),
answered AS (SELECT c.dj_record_id, count(*) AS n FROM question_answer a JOIN called c ON a.dj_record_ext_id = c.id GROUP BY ALL)
SELECT g.id, g.dj_id,
       (SELECT count(*) FROM called c WHERE c.dj_record_id = g.id) AS respondents,
       coalesce((SELECT n FROM answered a WHERE a.dj_record_id = g.id), 0) AS answers
FROM gone g
