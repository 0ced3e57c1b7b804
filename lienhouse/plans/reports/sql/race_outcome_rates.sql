SELECT race_label, count(*) AS total_records, @volumes, @rates
FROM @records_with_race
GROUP BY 1
