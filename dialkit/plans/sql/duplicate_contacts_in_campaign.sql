-- Phones on several contacts of one campaign.
SELECT dj_id, phone, count(*) AS contacts, min(id) AS first_id, max(id) AS last_id
FROM dj_record WHERE phone IS NOT NULL GROUP BY dj_id, phone HAVING count(*) >= 2
