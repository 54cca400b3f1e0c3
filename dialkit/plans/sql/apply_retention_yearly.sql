-- Years that end on or before the cutoff 2023-08-01, with their answer rows.
SELECT strftime(createdate, '%Y') AS period, count(*) AS rows
FROM question_answer
WHERE createdate IS NOT NULL AND (CAST(strftime(createdate, '%Y') AS INTEGER) + 1) * 100 + 1 <= 2023 * 100 + 8
GROUP BY 1
