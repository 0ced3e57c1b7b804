SELECT lei, count(*) AS application_count, @amounts FROM loan_applications GROUP BY lei
