WITH requests AS (FROM @validated_requests),
records AS (SELECT activity_year, state_code, loan_purpose, lei, action_taken, @county AS county
    FROM loan_applications),
markets AS (
    SELECT request_id, action_taken, coalesce(county = scope_county, true) AS in_scope, CASE
        WHEN endpoint = 'executive' THEN lei
        WHEN scope_state IS NOT NULL THEN county
        ELSE MAP {'CA': '06', 'FL': '12', 'IL': '17', 'NY': '36', 'TX': '48'}[state_code] END AS code
    FROM requests JOIN records ON is_valid
        AND (scope_year IS NULL OR activity_year = scope_year)
        AND (scope_state IS NULL OR state_code = scope_state)
        AND (scope_purpose IS NULL OR loan_purpose = scope_purpose)
        AND (scope_lei IS NULL OR lei = scope_lei)),
totals AS (SELECT request_id, @counts, @rates FROM markets WHERE in_scope GROUP BY request_id),
leaders AS (
    SELECT request_id, code AS leading_code
    FROM markets
    WHERE action_taken <> 6 AND code IS NOT NULL
    GROUP BY request_id, code
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY count(*) DESC, code) = 1)
SELECT request_id, endpoint,
    CASE WHEN NOT is_valid THEN 'invalid' WHEN total_records > 0 THEN 'ok' ELSE 'empty' END AS status,
    CASE WHEN is_valid THEN coalesce(total_records, 0) END AS total_records,
    coalesce(application_volume, CASE WHEN is_valid AND endpoint = 'geography' THEN 0 END)
        AS application_volume,
    CASE WHEN is_valid THEN coalesce(credit_decisions, 0) END AS credit_decisions,
    origination_rate, denial_rate, leading_code
FROM requests LEFT JOIN totals USING (request_id) LEFT JOIN leaders USING (request_id)
