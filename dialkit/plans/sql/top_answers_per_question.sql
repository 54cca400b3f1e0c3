-- Five most frequent stored answers per question, ties by answer in code-point order.
WITH c AS (
    SELECT question_id, answer, count(*) AS answers FROM question_answer
    WHERE answer IS NOT NULL GROUP BY question_id, answer
), r AS (
    SELECT question_id, CAST(row_number() OVER (PARTITION BY question_id ORDER BY answers DESC, answer COLLATE "C" ASC) AS INTEGER) AS rank,
           answer, answers
    FROM c
)
SELECT * FROM r WHERE rank <= 5
