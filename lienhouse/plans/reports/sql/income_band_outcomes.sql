SELECT @income_band AS income_band,
    coalesce(1 + (income >= 50)::INT + (income >= 100)::INT + (income >= 150)::INT
        + (income >= 250)::INT, 99) AS band_order,
    @volumes, @rates, @mean_originated
FROM loan_applications
GROUP BY 1, 2
