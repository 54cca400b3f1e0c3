-- Respondents and completions by time-zone code and hour of the scheduled call.
SELECT z.code, CAST(hour(e.callafterdate) AS INTEGER) AS hour, count(*) AS respondents,
       count(*) FILTER (WHERE e.cause_codes_id = 3) AS done,
       count(*) FILTER (WHERE e.cause_codes_id = 3) / count(*) AS done_rate
FROM dj_record_ext e LEFT JOIN time_zone z ON z.id = e.timezone_id
WHERE e.callafterdate IS NOT NULL AND e.cause_codes_id IS NOT NULL
GROUP BY z.code, hour(e.callafterdate)
