WITH received AS (SELECT @utc_day(received_at) AS day FROM loan_applications),
days AS (
    SELECT unnest(generate_series(make_date(year(min(day)), 1, 1),
        make_date(year(max(day)), 12, 31), INTERVAL 1 DAY))::DATE AS calendar_date
    FROM received)
SELECT calendar_date, year(calendar_date)::INT AS calendar_year,
    month(calendar_date)::INT AS month_no, monthname(calendar_date) AS month_name,
    quarter(calendar_date)::INT AS quarter_no, 'Qtr ' || quarter(calendar_date) AS quarter_label,
    day(calendar_date)::INT AS day_of_month, count(day) AS total_records
FROM days LEFT JOIN received ON day = calendar_date
GROUP BY calendar_date
