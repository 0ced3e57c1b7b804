SELECT record_id, received_at, activity_year, lei, action_taken, loan_amount,
    state_code, loan_type, loan_purpose, lien_status,
    concat_ws(',',
        CASE WHEN state_code IS NULL THEN 'state_code' END,
        CASE WHEN loan_type IS NULL THEN 'loan_type' END,
        CASE WHEN loan_purpose IS NULL THEN 'loan_purpose' END,
        CASE WHEN lien_status IS NULL THEN 'lien_status' END) AS missing_fields
FROM loan_applications
WHERE missing_fields <> ''
