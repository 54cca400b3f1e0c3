-- Surviving staged rows numbered after the largest contact id, in import_id order.
WITH survivors AS (
    SELECT ip.import_id FROM import_phones ip
    WHERE ip.phone IS NULL
       OR ip.phone NOT IN (SELECT phone FROM dj_record WHERE dj_id = 1007 AND phone IS NOT NULL)
)
SELECT import_id,
       (SELECT max(id) FROM dj_record) + row_number() OVER (ORDER BY import_id) AS id
FROM survivors
