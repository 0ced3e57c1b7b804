SELECT activity_year AS application_year, count(*) AS total_applications, @amounts,
    median(loan_amount) AS median_loan_amount, median(income) AS median_income
FROM loan_applications
GROUP BY 1
