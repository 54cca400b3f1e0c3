WITH states AS (
  SELECT user_id, detail AS state, createdate AS since,
         lead(createdate) OVER (PARTITION BY session_id ORDER BY createdate, id) AS until
  FROM operator_activity WHERE table_name = 'logon_transition' AND createdate IS NOT NULL),
kept AS (SELECT *, date_trunc('day', since)::TIMESTAMP + INTERVAL 1 DAY AS midnight
         FROM states WHERE until IS NOT NULL AND until - since <= INTERVAL 24 HOURS),
days AS (
  SELECT user_id, since::DATE AS day, state, 1 AS begun, epoch_us(least(until, midnight)) - epoch_us(since) AS micros FROM kept
  UNION ALL
  SELECT user_id, midnight::DATE, state, 0, epoch_us(until) - epoch_us(midnight) FROM kept WHERE until > midnight)
SELECT user_id, day, state, sum(begun)::BIGINT AS changes, (sum(micros) // 1000000)::BIGINT AS seconds
FROM days GROUP BY user_id, day, state
