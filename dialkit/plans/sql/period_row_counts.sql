-- Rows per load-month label of contacts and respondents, with the month it names.
WITH p AS (
    SELECT 'dj_record' AS table_name, period, count(*) AS rows FROM dj_record GROUP BY period
    UNION ALL
    SELECT 'dj_record_ext', period, count(*) FROM dj_record_ext GROUP BY period
), parsed AS (
    SELECT *, regexp_extract(period, '^([0-9]{1,2})_([0-9]{4})$', 1) AS m,
              regexp_extract(period, '^([0-9]{1,2})_([0-9]{4})$', 2) AS y
    FROM p
), dated AS (
    SELECT table_name, period, rows,
           CASE WHEN m <> '' AND CAST(m AS INTEGER) BETWEEN 1 AND 12
                THEN make_date(CAST(y AS INTEGER), CAST(m AS INTEGER), 1) END AS month_start
    FROM parsed
)
SELECT table_name, period, rows, month_start, strftime(month_start, '%Y_%m') AS label_sorted FROM dated
