SELECT activity_year, state_code, loan_type, count(*) AS total_records,
    count(@number(interest_rate)) AS priced_records,
    avg(@number(loan_to_value_ratio)) AS average_ltv,
    avg(@number(debt_to_income_ratio)) AS average_dti,
    avg(@number(interest_rate)) AS average_interest_rate,
    avg(@number(rate_spread)) AS average_rate_spread,
    count(*) FILTER (hoepa_status = '1') / count(*) AS high_cost_share
FROM loan_applications
GROUP BY 1, 2, 3
