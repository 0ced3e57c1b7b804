SELECT @report_state AS state_name,
    count(*) FILTER (action_taken <> 6 AND activity_year = 2023) AS volume_2023,
    count(*) FILTER (action_taken <> 6 AND activity_year = 2024) AS volume_2024,
    count(*) FILTER (action_taken <> 6 AND activity_year = 2025) AS volume_2025,
    @volume - volume_2023 - volume_2024 - volume_2025 AS volume_other_years,
    @volume AS volume_total
FROM loan_applications
GROUP BY 1
