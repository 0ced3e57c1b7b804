SELECT unnest(['application_year', 'lei', 'loan_amount', 'income']) AS field_name,
    count(*) - unnest([count(activity_year), count(lei), count(loan_amount), count(income)])
        AS null_count,
    unnest([
        count(*) FILTER (activity_year < 2000 OR activity_year > 2030),
        count(*) FILTER (lei IS NULL OR trim(lei, ' ') = ''),
        count(*) FILTER (loan_amount <= 0),
        count(*) FILTER (income < 0)]) AS invalid_count
FROM loan_applications
