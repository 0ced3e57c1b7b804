SELECT scope_year, lei, segment_kind, segment_code, place AS volume_rank, lender_volume,
    count(*) AS segment_volume, count(*) / lender_volume AS segment_share
FROM (
    SELECT *, unnest(['state', 'purpose']) AS segment_kind,
        unnest([state_code, loan_purpose]) AS segment_code
    FROM @records_by_year_choice JOIN @ranked_lenders USING (scope_year, lei)
    WHERE place <= 10 AND action_taken <> 6)
GROUP BY 1, 2, 3, 4, 5, 6
