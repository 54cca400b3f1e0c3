-- Respondents due for a call at 2026-12-15, ranked per campaign by call time then id.
SELECT r.dj_id, e.id, r.phone, e.callafterdate,
       CAST(row_number() OVER (PARTITION BY r.dj_id ORDER BY e.callafterdate, e.id) AS INTEGER) AS queue_pos
FROM dj_record_ext e
JOIN dj_record r ON r.id = e.dj_record_id AND r.in_queue = true AND r.phone IS NOT NULL
JOIN dj d ON d.id = r.dj_id AND d.archive = false
WHERE e.archive = false AND e.cause_codes_id = 1 AND e.callafterdate IS NOT NULL
  AND e.callafterdate <= TIMESTAMP '2026-12-15 00:00:00'
