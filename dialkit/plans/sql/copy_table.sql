-- The copy target after two runs: every respondent id and account code twice.
SELECT id AS user_id, dop1 AS value FROM dj_record_ext
UNION ALL
SELECT id AS user_id, dop1 AS value FROM dj_record_ext
