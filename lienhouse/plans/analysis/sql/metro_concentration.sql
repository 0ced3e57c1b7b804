WITH areas AS (
    SELECT scope_year, derived_msa_md, sum(loan_amount) AS total_loan_amount,
        total_loan_amount / sum(total_loan_amount) OVER (PARTITION BY scope_year) AS amount_share
    FROM @records_by_year_choice
    WHERE loan_amount IS NOT NULL
    GROUP BY 1, 2)
SELECT scope_year, (row_number() OVER largest)::INT AS amount_rank, derived_msa_md,
    total_loan_amount, amount_share, sum(amount_share) OVER largest AS cumulative_share
FROM areas
WHERE derived_msa_md <> '99999'
WINDOW largest AS (PARTITION BY scope_year ORDER BY total_loan_amount DESC, derived_msa_md)
QUALIFY amount_rank <= 5
