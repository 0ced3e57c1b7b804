SELECT COLUMNS('^applicant_race_[1-5]'), COLUMNS('^applicant_ethnicity_[1-5]'), applicant_sex,
    applicant_age, applicant_credit_score_type, count(*) AS applicant_count,
    avg(income) AS average_income, median(income) AS median_income
FROM loan_applications
GROUP BY ALL
