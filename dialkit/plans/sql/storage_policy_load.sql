SELECT table_name, id, createdate
FROM operator_activity
WHERE (table_name IN ('stat_operation', 'stat_session', 'stat_surfing')
       AND (createdate IS NULL OR createdate < TIMESTAMP '2023-09-01' OR createdate >= TIMESTAMP '2027-12-01'))
   OR (table_name IN ('logon_transition', 'operation', 'user_session')
       AND (createdate IS NULL OR createdate < TIMESTAMP '2023-01-01' OR createdate >= TIMESTAMP '2028-01-01'))
