WITH types AS (
    SELECT column_name, CASE
        WHEN regexp_full_match(column_name, 'activity_year|action_taken|purchaser_type|preapproval'
            || '|loan_type|loan_purpose|lien_status|reverse_mortgage|open_end_line_of_credit'
            || '|business_or_commercial_purpose|hoepa_status|construction_method|occupancy_type'
            || '|(co_)?applicant_(credit_score_type|sex)|submission_of_application'
            || '|initially_payable_to_institution|denial_reason_.') THEN 'integer'
        WHEN column_name = 'income' OR regexp_matches(column_name, '_(amount|value|ratio|rate'
            || '|percent|income|score|age|year|limit|fee|cost|points|payment|penalty|period|units'
            || '|population)') THEN 'numeric'
        ELSE 'string' END AS column_type
    FROM @record_fields),
cells AS (
    SELECT *, cell IS NULL OR @strip(cell) IN ('', 'NA') AS is_blank,
        CASE column_type WHEN 'integer' THEN @whole(cell) WHEN 'numeric' THEN @number(cell) END AS value
    FROM @raw_cells JOIN types USING (column_name))
SELECT column_name, column_type, count(*) FILTER (is_blank) AS blank_cells,
    count(*) FILTER (NOT is_blank AND column_type <> 'string' AND value IS NULL) AS lost_cells,
    count(*) - blank_cells - lost_cells AS kept_cells,
    min(value) AS min_value, max(value) AS max_value
FROM cells
GROUP BY column_name, column_type
