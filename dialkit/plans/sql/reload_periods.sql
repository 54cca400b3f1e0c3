WITH stored AS (
  SELECT table_name, createdate, detail,
         CASE WHEN table_name IN ('stat_operation', 'stat_session', 'stat_surfing') THEN strftime(createdate, '%Y_%m')
              ELSE strftime(createdate, '%Y') END AS period
  FROM operator_activity
  WHERE (table_name IN ('stat_operation', 'stat_session', 'stat_surfing')
         AND createdate >= TIMESTAMP '2023-09-01' AND createdate < TIMESTAMP '2027-12-01')
     OR (table_name IN ('logon_transition', 'operation', 'user_session')
         AND createdate >= TIMESTAMP '2023-01-01' AND createdate < TIMESTAMP '2028-01-01'))
SELECT table_name, period, count(*) AS rows_before,
       count(*) FILTER (year(createdate) <> 2026 OR detail IS NOT NULL) AS rows_after
FROM stored GROUP BY table_name, period
