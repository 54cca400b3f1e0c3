-- Valid answer rows (createdate present, respondent and question exist), once each, with month.
SELECT DISTINCT qa.dj_record_ext_id, qa.question_id, qa.answer, qa.createdate,
       strftime(qa.createdate, '%Y_%m') AS period
FROM question_answer qa
WHERE qa.createdate IS NOT NULL
  AND qa.dj_record_ext_id IN (SELECT id FROM dj_record_ext)
  AND qa.question_id IN (SELECT id FROM question)
