-- Answer rows with the first missing link: respondent, contact, campaign, question, questionnaire.
SELECT qa.*,
       CASE WHEN e.id IS NULL THEN 'no_respondent'
            WHEN r.id IS NULL THEN 'no_contact'
            WHEN d.id IS NULL THEN 'no_campaign'
            WHEN q.id IS NULL THEN 'no_question'
            WHEN NOT EXISTS (SELECT 1 FROM app_question_staff a WHERE a.app_id = d.app_id AND a.question_id = qa.question_id)
                 THEN 'outside_questionnaire' END AS reason
FROM question_answer qa
LEFT JOIN dj_record_ext e ON e.id = qa.dj_record_ext_id
LEFT JOIN dj_record r ON r.id = e.dj_record_id
LEFT JOIN dj d ON d.id = r.dj_id
LEFT JOIN question q ON q.id = qa.question_id
WHERE e.id IS NULL OR r.id IS NULL OR d.id IS NULL OR q.id IS NULL
   OR NOT EXISTS (SELECT 1 FROM app_question_staff a WHERE a.app_id = d.app_id AND a.question_id = qa.question_id)
