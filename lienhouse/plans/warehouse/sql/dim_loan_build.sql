SELECT product.*, row_number() OVER (ORDER BY sort_key) AS loan_key, record_count
FROM (
    SELECT struct_pack(loan_type, loan_purpose, lien_status, reverse_mortgage,
            open_end_line_of_credit, business_or_commercial_purpose, conforming_loan_limit
        ) AS product,
        list_transform([loan_type, loan_purpose, lien_status, reverse_mortgage,
            open_end_line_of_credit, business_or_commercial_purpose, conforming_loan_limit],
            lambda field: coalesce('+' || field, '')) AS sort_key,
        count(*) AS record_count
    FROM loan_applications
    WHERE loan_type || loan_purpose || lien_status IS NOT NULL
    GROUP BY 1, 2)
