-- Answer rows per monthly period of the 40 months to 2026_12, plus one row of rejects.
WITH w AS (
    SELECT strftime(m, '%Y_%m') AS period, m AS s, m + INTERVAL 1 MONTH AS e
    FROM (SELECT unnest(generate_series(TIMESTAMP '2023-09-01', TIMESTAMP '2026-12-01', INTERVAL 1 MONTH)) AS m)
), c AS (
    SELECT w.period, count(x.createdate) AS rows
    FROM w LEFT JOIN question_answer x ON x.createdate >= w.s AND x.createdate < w.e
    GROUP BY w.period
)
SELECT period, rows FROM c
UNION ALL
SELECT NULL, (SELECT count(*) FROM question_answer) - (SELECT sum(rows) FROM c)
