-- Answers made of known codes whose text differs from the codes joined by ';'.
WITH answers AS (
    SELECT answer, count(*) AS rows FROM question_answer WHERE answer IS NOT NULL GROUP BY answer
), parts AS (
    SELECT answer, unnest(string_split(answer, ';')) AS part, generate_subscripts(string_split(answer, ';'), 1) AS pos
    FROM answers
), tags AS (
    SELECT DISTINCT tag, translate(tag, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM question_answer_locale
), spelled AS (
    SELECT answer, pos, trim(part, ' ') AS token,
           translate(trim(part, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM parts WHERE trim(part, ' ') <> ''
), found AS (
    SELECT s.answer, s.pos, coalesce(
        (SELECT max(tag) FROM tags WHERE tags.tag = s.token),
        (SELECT CASE WHEN count(*) = 1 THEN max(tag) END FROM tags WHERE tags.folded = s.folded)) AS tag
    FROM spelled s
), firsts AS (
    SELECT answer, tag, min(pos) AS pos FROM found GROUP BY answer, tag
), standard AS (
    SELECT answer, string_agg(tag, ';' ORDER BY pos) AS standard_answer
    FROM firsts GROUP BY answer HAVING count(*) = count(tag)
)
SELECT answer, standard_answer, rows FROM standard JOIN answers USING (answer) WHERE answer <> standard_answer
