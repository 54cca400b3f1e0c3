-- Contacts whose phone is on the blacklist as exact text.
SELECT id, dj_id, phone FROM dj_record
WHERE phone IN (SELECT phone FROM black_list WHERE phone IS NOT NULL)
