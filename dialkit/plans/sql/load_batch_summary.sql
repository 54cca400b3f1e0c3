-- Per import load: respondents, campaigns, call window, completions and periods.
SELECT e.load_id, count(*) AS respondents, count(DISTINCT r.dj_id) AS campaigns,
       min(e.callafterdate) AS first_call, max(e.callafterdate) AS last_call,
       count(*) FILTER (WHERE e.cause_codes_id = 3) AS done, count(DISTINCT e.period) AS periods
FROM dj_record_ext e LEFT JOIN dj_record r ON r.id = e.dj_record_id
WHERE e.load_id IS NOT NULL
GROUP BY e.load_id
