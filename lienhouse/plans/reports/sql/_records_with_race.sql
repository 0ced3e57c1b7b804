(SELECT *, CASE len(races) WHEN 0 THEN 'Unknown' WHEN 1 THEN races[1]
        ELSE 'Multiple races reported' END AS race_label
FROM (
    SELECT *, list_distinct(list_transform(codes, lambda code: CASE
        WHEN regexp_full_match(code, ' *1 *') THEN 'American Indian or Alaska Native'
        WHEN regexp_full_match(code, ' *2[1-7]? *') THEN 'Asian'
        WHEN regexp_full_match(code, ' *3 *') THEN 'Black or African American'
        WHEN regexp_full_match(code, ' *4[1-4]? *') THEN 'Native Hawaiian or Other Pacific Islander'
        WHEN regexp_full_match(code, ' *5 *') THEN 'White'
        WHEN regexp_full_match(code, ' *6 *') THEN 'Information not provided'
        WHEN regexp_full_match(code, ' *7 *') THEN 'Not applicable' END)) AS races
    FROM (SELECT *, [*COLUMNS('^applicant_race_[1-5]')] AS codes FROM loan_applications)))
