-- Staged rows whose phone is not a phone of a campaign 1007 contact (when 1007 deduplicates).
WITH gate AS (
    SELECT coalesce(bool_or(p.shortname IS NOT NULL AND NOT (lower(p.shortname) LIKE '%test%')), false) AS dedupe
    FROM dj d JOIN project p ON p.id = d.project_id WHERE d.id = 1007
)
SELECT ip.* FROM import_phones ip
WHERE NOT (SELECT dedupe FROM gate)
   OR ip.phone IS NULL
   OR ip.phone NOT IN (SELECT phone FROM dj_record WHERE dj_id = 1007 AND phone IS NOT NULL)
