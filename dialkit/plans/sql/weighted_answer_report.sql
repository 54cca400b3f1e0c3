-- Answer shares with each respondent weighted so that zones and load years count as in the whole campaign.
WITH RECURSIVE people AS (
    SELECT r.dj_id, e.id AS respondent, e.timezone_id AS zone, right(e.period, 4) AS year
    FROM dj_record_ext e
    JOIN dj_record r ON r.id = e.dj_record_id
    JOIN dj ON dj.id = r.dj_id AND dj.archive = false
    JOIN app ON app.id = dj.app_id AND app.archive = false
    WHERE e.archive = false
), given AS (
    SELECT DISTINCT p.dj_id, p.respondent, qa.question_id, qa.answer
    FROM question_answer qa
    JOIN people p ON p.respondent = qa.dj_record_ext_id
    JOIN dj ON dj.id = p.dj_id
    JOIN app_question_staff l ON l.app_id = dj.app_id AND l.question_id = qa.question_id
    JOIN question q ON q.id = qa.question_id AND q.archive = false
    WHERE qa.answer IS NOT NULL
), targets AS (
    SELECT *, count(*) OVER (PARTITION BY dj_id, zone) AS in_zone, count(*) OVER (PARTITION BY dj_id, year) AS in_year
    FROM people
), fitted AS (
    SELECT 0 AS round, *, 1::DOUBLE AS weight FROM targets WHERE respondent IN (SELECT respondent FROM given)
    UNION ALL
    SELECT round + 1, dj_id, respondent, zone, year, in_zone, in_year,
           weight * in_year / sum(weight) OVER (PARTITION BY dj_id, year)
    FROM (SELECT * REPLACE (weight * in_zone / sum(weight) OVER (PARTITION BY dj_id, zone) AS weight)
          FROM fitted WHERE round < 20)
), weights AS (
    SELECT respondent, weight FROM fitted WHERE round = 20
), totals AS (
    SELECT dj_id, question_id, sum(weight) AS total
    FROM (SELECT DISTINCT dj_id, question_id, respondent FROM given) JOIN weights USING (respondent) GROUP BY ALL
)
SELECT dj_id, question_id, answer, count(*) AS respondents, sum(weight) / any_value(total) AS weighted_share
FROM given JOIN weights USING (respondent) JOIN totals USING (dj_id, question_id)
GROUP BY dj_id, question_id, answer
