SELECT row_id, year AS activity_year, lender AS lei, action AS action_taken,
    amount AS loan_amount, @number(income) AS income, rejection_reason
FROM @judged_rows
