CASE
    WHEN regexp_full_match(upper(@county), ' *(|UNKNOWN|NA|N/A|NULL) *') THEN 'Unknown county'
    WHEN state_code IS NULL OR state_code = '' THEN 'Unknown - ' || @county
    WHEN state_code IN @states THEN state_code || ' - ' || @county
    ELSE 'Unmapped county' END
