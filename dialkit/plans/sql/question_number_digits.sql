-- Question number from all digits of the name; -1 when absent or above 2^31-1.
WITH d AS (SELECT id, name, regexp_replace(name, '[^0-9]', '', 'g') AS digits FROM question)
SELECT id, name,
       CAST(CASE WHEN digits IS NULL OR digits = '' THEN -1
                 WHEN ltrim(digits, '0') = '' THEN 0
                 WHEN length(ltrim(digits, '0')) > 10 THEN -1
                 WHEN CAST(ltrim(digits, '0') AS BIGINT) > 2147483647 THEN -1
                 ELSE CAST(ltrim(digits, '0') AS BIGINT) END AS INTEGER) AS qnumber
FROM d
