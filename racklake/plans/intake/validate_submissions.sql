SELECT submission_id,
       CASE WHEN failed_check IS NULL THEN 201
            WHEN failed_check IN ('sensor', 'range', 'unit') THEN 422
            ELSE 400 END AS status,
       CASE WHEN failed_check = 'range' THEN 'invalid_value'
            WHEN status = 422 THEN 'invalid_' || failed_check
            WHEN status = 400 THEN 'bad_request' END AS code,
       failed_check
FROM {{checked_submissions}}
