-- Phones that are contacts of two or more campaigns.
SELECT phone, count(DISTINCT dj_id) AS campaigns, count(*) AS contacts
FROM dj_record WHERE phone IS NOT NULL GROUP BY phone HAVING count(DISTINCT dj_id) >= 2
