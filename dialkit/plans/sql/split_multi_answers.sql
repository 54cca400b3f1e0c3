-- One row per ';' token of every non-NULL answer, with its 1-based position.
SELECT dj_record_ext_id, question_id, createdate,
       CAST(unnest(range(1, len(string_split(answer, ';')) + 1)) AS INTEGER) AS pos,
       unnest(string_split(answer, ';')) AS token
FROM question_answer WHERE answer IS NOT NULL
