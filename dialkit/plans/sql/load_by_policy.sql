-- Rows per period of each table under the storage policy, plus rejects per table.
SELECT * FROM (WITH w AS (
    SELECT strftime(m, '%Y_%m') AS period, m AS s, m + INTERVAL 1 MONTH AS e
    FROM (SELECT unnest(generate_series(TIMESTAMP '2023-09-01', TIMESTAMP '2027-11-01', INTERVAL 1 MONTH)) AS m)
), c AS (
    SELECT w.period, count(x.createdate) AS rows
    FROM w LEFT JOIN question_answer x ON x.createdate >= w.s AND x.createdate < w.e
    GROUP BY w.period
)
SELECT 'question_answer' AS table_name, period, rows FROM c
UNION ALL
SELECT 'question_answer', NULL, (SELECT count(*) FROM question_answer) - (SELECT sum(rows) FROM c))
UNION ALL
SELECT * FROM (WITH w AS (
    SELECT strftime(m, '%Y_%m') AS period, m AS s, m + INTERVAL 1 MONTH AS e
    FROM (SELECT unnest(generate_series(TIMESTAMP '2023-09-01', TIMESTAMP '2027-11-01', INTERVAL 1 MONTH)) AS m)
), c AS (
    SELECT w.period, count(x.callafterdate) AS rows
    FROM w LEFT JOIN dj_record_ext x ON x.callafterdate >= w.s AND x.callafterdate < w.e
    GROUP BY w.period
)
SELECT 'dj_record_ext' AS table_name, period, rows FROM c
UNION ALL
SELECT 'dj_record_ext', NULL, (SELECT count(*) FROM dj_record_ext) - (SELECT sum(rows) FROM c))
UNION ALL
SELECT * FROM (WITH w AS (
    SELECT strftime(m, '%Y') AS period, m AS s, m + INTERVAL 1 YEAR AS e
    FROM (SELECT unnest(generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2027-01-01', INTERVAL 1 YEAR)) AS m)
), c AS (
    SELECT w.period, count(x.modifydate) AS rows
    FROM w LEFT JOIN question x ON x.modifydate >= w.s AND x.modifydate < w.e
    GROUP BY w.period
)
SELECT 'question' AS table_name, period, rows FROM c
UNION ALL
SELECT 'question', NULL, (SELECT count(*) FROM question) - (SELECT sum(rows) FROM c))
