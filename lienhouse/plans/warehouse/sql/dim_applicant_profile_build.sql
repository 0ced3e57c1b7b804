SELECT profile_hash, row_number() OVER (ORDER BY profile_hash) AS applicant_profile_key,
    first_record_id, record_count, @profile_fields
FROM (
    SELECT @profile_hash AS profile_hash, min(record_id) AS first_record_id,
        count(*) AS record_count
    FROM loan_applications
    GROUP BY 1)
JOIN loan_applications ON record_id = first_record_id
