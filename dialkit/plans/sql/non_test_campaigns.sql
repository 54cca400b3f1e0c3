-- Per campaign: its project and whether imports deduplicate against it.
SELECT d.id AS dj_id, d.project_id, p.shortname,
       coalesce(p.id IS NOT NULL AND p.shortname IS NOT NULL AND NOT (lower(p.shortname) LIKE '%test%'), false) AS dedupe
FROM dj d LEFT JOIN project p ON p.id = d.project_id
