SELECT upper(slot) AS denial_slot, count(nullif(reason, '')) AS filled_count
FROM loan_applications UNPIVOT INCLUDE NULLS (reason FOR slot IN (COLUMNS('denial_reason_.')))
GROUP BY slot
