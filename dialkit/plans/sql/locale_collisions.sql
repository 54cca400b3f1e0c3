-- Tags and labels carried by two or more locale rows.
SELECT 'tag' AS kind, tag AS value, count(*) AS entries, count(DISTINCT rus_text) AS distinct_partners
FROM question_answer_locale GROUP BY tag HAVING count(*) >= 2
UNION ALL
SELECT 'label' AS kind, rus_text AS value, count(*) AS entries, count(DISTINCT tag) AS distinct_partners
FROM question_answer_locale WHERE rus_text IS NOT NULL GROUP BY rus_text HAVING count(*) >= 2
