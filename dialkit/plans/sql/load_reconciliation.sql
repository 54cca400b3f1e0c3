WITH loads AS (SELECT DISTINCT id, dj_id, countload FROM dj_load WHERE id IS NOT NULL),
ids AS (SELECT id FROM loads UNION SELECT load_id FROM dj_record_ext WHERE load_id IS NOT NULL),
stored AS (
    SELECT e.load_id, count(*) AS respondents, count(DISTINCT e.dj_record_id) AS contacts,
           count(*) FILTER (WHERE EXISTS (SELECT 1 FROM dj_record r WHERE r.id = e.dj_record_id AND r.dj_id <> l.dj_id)) AS foreign_respondents
    FROM dj_record_ext e LEFT JOIN loads l ON l.id = e.load_id
    GROUP BY e.load_id)
SELECT ids.id AS load_id, l.id IS NOT NULL AS recorded, l.dj_id, l.countload,
       coalesce(s.respondents, 0) AS respondents, coalesce(s.contacts, 0) AS contacts,
       l.countload - coalesce(s.contacts, 0) AS difference, coalesce(s.foreign_respondents, 0) AS foreign_respondents
FROM ids LEFT JOIN loads l ON l.id = ids.id LEFT JOIN stored s ON s.load_id = ids.id
