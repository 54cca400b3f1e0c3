-- Contacts no respondent row points to.
SELECT * FROM dj_record r
WHERE NOT EXISTS (SELECT 1 FROM dj_record_ext e WHERE e.dj_record_id = r.id)
