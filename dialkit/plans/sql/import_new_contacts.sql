-- New contacts of the import into campaign 1007 as of 2026-12-15.
WITH survivors AS (
    SELECT ip.import_id, ip.phone FROM import_phones ip
    WHERE ip.phone IS NULL
       OR ip.phone NOT IN (SELECT phone FROM dj_record WHERE dj_id = 1007 AND phone IS NOT NULL)
)
SELECT import_id,
       (SELECT max(id) FROM dj_record) + row_number() OVER (ORDER BY import_id) AS id,
       CAST(1007 AS BIGINT) AS dj_id, phone, true AS in_queue, '12_2026' AS period
FROM survivors
