WITH decisions AS (
    SELECT lei, (action_taken = 3)::INT AS denied, derived_race, derived_ethnicity, derived_sex,
        applicant_age, avg(denied) OVER (
            PARTITION BY activity_year, state_code, derived_msa_md, loan_purpose, lien_status) AS expected
    FROM loan_applications WHERE action_taken <= 3),
scoped AS (
    SELECT *, count(*) OVER (PARTITION BY scope_lei) AS all_decisions,
        sum(denied) OVER (PARTITION BY scope_lei) AS all_denials
    FROM (SELECT *, unnest([lei, NULL]) AS scope_lei FROM decisions))
SELECT scope_lei, trait, trait_value, count(*) AS credit_decisions, sum(denied)::BIGINT AS denials,
    avg(denied) AS denial_rate, count(*) / all_decisions AS decision_share,
    (all_denials - sum(denied)) / nullif(all_decisions - count(*), 0) AS others_denial_rate,
    sum(expected) AS expected_denials, sum(denied) / nullif(sum(expected), 0) AS denial_ratio
FROM scoped UNPIVOT INCLUDE NULLS (
    trait_value FOR trait IN (derived_race, derived_ethnicity, derived_sex, applicant_age))
GROUP BY scope_lei, trait, trait_value, all_decisions, all_denials
