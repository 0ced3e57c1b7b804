WITH records AS (
    SELECT activity_year AS year, action_taken, lei, loan_amount, income, race_label AS race,
        @report_state AS state, @purpose_label AS purpose, @county_label AS county,
        @income_band AS band, @sex_label AS sex
    FROM @records_with_race),
any_year AS (
    SELECT selection_id, coalesce(len(years), 0) = 0 OR list_contains(years, year) AS in_years, records.*
    FROM report_selections JOIN records
        ON (coalesce(len(states), 0) = 0 OR list_contains(states, state))
        AND (coalesce(len(purposes), 0) = 0 OR list_contains(purposes, purpose))
        AND (coalesce(len(counties), 0) = 0 OR list_contains(counties, county))
        AND (coalesce(len(leis), 0) = 0 OR list_contains(leis, lei))),
ranks AS (
    SELECT selection_id, lei,
        (row_number() OVER (PARTITION BY selection_id ORDER BY count(*) DESC, lei))::INT AS place
    FROM any_year WHERE in_years AND action_taken <> 6 GROUP BY selection_id, lei),
shown AS (
    SELECT selection_id, action_taken, loan_amount, income, place, unnest([
        ['cards'], ['year', year::TEXT], ['action', action_taken::TEXT], ['lender', lei],
        ['state', state], ['purpose', purpose], ['county', county], ['income', band], ['sex', sex],
        ['race', race], ['year_state', year::TEXT, state], ['year_purpose', year::TEXT, purpose],
        ['state_purpose', state, purpose], ['state_income', state, band],
        ['income_purpose', band, purpose],
        CASE WHEN place <= 15 THEN ['top15', lei] END,
        CASE WHEN place <= 15 THEN ['top15_total'] END,
        CASE WHEN place <= 10 THEN ['top10_state', lei, state] END,
        CASE WHEN place <= 10 THEN ['top10_purpose', lei, purpose] END]) AS cell
    FROM any_year LEFT JOIN ranks USING (selection_id, lei)
    WHERE in_years
    UNION ALL BY NAME
    SELECT selection_id, unnest([['cards'], ['top15_total']]) AS cell FROM report_selections),
cells AS (
    SELECT selection_id, cell[1] AS visual, cell[2] AS category, cell[3] AS series,
        min(place) FILTER (cell[1] IN ('top15', 'top10_state', 'top10_purpose')) AS volume_rank,
        count(action_taken) AS total_records, @volumes, @action(1) AS originations,
        @action(2) AS approved_not_accepted, @action(3) AS denials, @rates, @mean_originated,
        median(income) FILTER (cell[1] IN ('cards', 'state')) AS median_income
    FROM shown WHERE cell IS NOT NULL GROUP BY selection_id, cell),
yearly AS (
    SELECT selection_id, year, bool_or(in_years) AS in_years, @volumes, @rates
    FROM any_year GROUP BY selection_id, year),
changes AS (
    SELECT now.selection_id, 'cards' AS visual,
        (now.application_volume - before.application_volume) / nullif(before.application_volume, 0)
            AS volume_change,
        100 * (now.origination_rate - before.origination_rate) AS origination_change_points,
        100 * (now.denial_rate - before.denial_rate) AS denial_change_points,
        now.year || ' vs ' || before.year AS comparison_label
    FROM (FROM yearly WHERE in_years QUALIFY year = max(year) OVER (PARTITION BY selection_id)) AS now
    JOIN yearly AS before ON before.selection_id = now.selection_id AND before.year = now.year - 1)
SELECT selection_id, visual, category, series,
    CASE WHEN visual = 'lender' OR volume_rank > 0 THEN coalesce(label, category) END AS lender_label,
    volume_rank, total_records, application_volume, credit_decisions, originations,
    approved_not_accepted, denials, origination_rate, denial_rate, average_originated_amount,
    median_income,
    CASE WHEN series IS NOT NULL THEN application_volume
        / nullif(sum(application_volume) OVER (PARTITION BY selection_id, visual, category), 0)
    END AS volume_share,
    CASE WHEN visual = 'cards' THEN total_records - expected_records END AS record_variance,
    volume_change, origination_change_points, denial_change_points, comparison_label
FROM cells
JOIN report_selections USING (selection_id)
LEFT JOIN changes USING (selection_id, visual)
LEFT JOIN @display_labels ON lei = category
