SELECT activity_year, state_code, @county AS county_code, @counts, @rates,
    max(received_at) AS last_received_at
FROM loan_applications
GROUP BY 1, 2, 3
