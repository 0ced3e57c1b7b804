SELECT @county_label AS county_label, @volumes, @decision_share(3) AS denial_rate
FROM loan_applications
GROUP BY 1
