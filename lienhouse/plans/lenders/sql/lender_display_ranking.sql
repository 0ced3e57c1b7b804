SELECT lei, coalesce(label, lei) AS lender_label, coalesce(volume, 0) AS application_volume,
    CASE WHEN volume > 0 THEN row_number() OVER (ORDER BY volume DESC NULLS LAST, lei) END
        AS volume_rank,
    coalesce(volume_rank <= 10, false) AS is_top_10, coalesce(volume_rank <= 15, false) AS is_top_15
FROM (SELECT lei, @volume AS volume FROM loan_applications GROUP BY lei)
FULL JOIN @display_labels USING (lei)
