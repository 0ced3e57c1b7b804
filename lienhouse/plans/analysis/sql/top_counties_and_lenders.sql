SELECT list_name,
    (row_number() OVER (PARTITION BY list_name ORDER BY count(*) DESC, code))::INT AS list_rank,
    code, count(*) AS application_count
FROM (SELECT 'county' AS list_name, @county AS code FROM loan_applications
    UNION ALL SELECT 'lender', lei FROM loan_applications)
GROUP BY list_name, code
QUALIFY list_rank <= 20
