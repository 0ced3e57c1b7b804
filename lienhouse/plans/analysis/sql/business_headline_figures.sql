SELECT count(*) AS total_applications, @action(1) AS originations, originations AS approvals,
    @action(3) AS denials, approvals / nullif(count(*), 0) AS approval_rate,
    denials / nullif(count(*), 0) AS denial_rate, avg(loan_amount) AS average_loan_amount,
    median(income) AS median_income
FROM loan_applications
