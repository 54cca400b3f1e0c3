-- Respondent rows whose contact exists, unchanged.
SELECT e.* FROM dj_record_ext e WHERE e.dj_record_id IN (SELECT id FROM dj_record)
