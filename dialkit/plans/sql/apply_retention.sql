-- Monthly answer periods before the 40-month cutoff 2023_08, with their rows.
SELECT strftime(createdate, '%Y_%m') AS period, count(*) AS rows
FROM question_answer
WHERE createdate IS NOT NULL AND strftime(createdate, '%Y_%m') < '2023_08'
GROUP BY 1
