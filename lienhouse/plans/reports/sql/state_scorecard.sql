SELECT @report_state AS state_name, @volumes, @rates, @mean_originated,
    median(income) AS median_income
FROM loan_applications
GROUP BY 1
