SELECT table_name, strftime(createdate, '%Y_%m') AS period, count(*) AS rows
FROM operator_activity
WHERE table_name IN ('stat_operation', 'stat_session', 'stat_surfing') AND createdate < TIMESTAMP '2023-08-01'
GROUP BY ALL
UNION ALL
SELECT table_name, strftime(createdate, '%Y') AS period, count(*) AS rows
FROM operator_activity
WHERE table_name IN ('logon_transition', 'operation', 'user_session') AND createdate < TIMESTAMP '2023-01-01'
GROUP BY ALL
