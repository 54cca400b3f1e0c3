-- Log rows: note and flag field without apostrophes, as JSON string literals.
WITH s AS (
    SELECT replace(dop3, '''', '') AS m, replace(dop5, '''', '') AS c FROM dj_record_ext
), e AS (
    SELECT replace(replace(replace(replace(replace(replace(replace(m,
               '\', '\\'), '"', '\"'), chr(8), '\b'), chr(12), '\f'), chr(10), '\n'), chr(13), '\r'), chr(9), '\t') AS m,
           replace(replace(replace(replace(replace(replace(replace(c,
               '\', '\\'), '"', '\"'), chr(8), '\b'), chr(12), '\f'), chr(10), '\n'), chr(13), '\r'), chr(9), '\t') AS c
    FROM s
)
SELECT '"' || m || '"' AS message, '"' || c || '"' AS comment FROM e
