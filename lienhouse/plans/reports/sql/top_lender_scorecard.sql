SELECT scope_year, coalesce(place, 0) AS volume_rank, lei, coalesce(label, lei) AS lender_label,
    @volumes, @rates, @mean_originated
FROM @records_by_year_choice JOIN @ranked_lenders USING (scope_year, lei)
LEFT JOIN @display_labels USING (lei)
WHERE place <= 15
GROUP BY GROUPING SETS ((scope_year), (scope_year, place, lei, label))
