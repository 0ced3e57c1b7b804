applicant_ethnicity_1, applicant_ethnicity_2, applicant_ethnicity_3, applicant_ethnicity_4,
applicant_ethnicity_5, applicant_ethnicity_observed, co_applicant_ethnicity_1,
co_applicant_ethnicity_2, co_applicant_ethnicity_3, co_applicant_ethnicity_4,
co_applicant_ethnicity_5, co_applicant_ethnicity_observed, applicant_race_1, applicant_race_2,
applicant_race_3, applicant_race_4, applicant_race_5, co_applicant_race_1, co_applicant_race_2,
co_applicant_race_3, co_applicant_race_4, co_applicant_race_5, co_applicant_race_observed,
applicant_sex, co_applicant_sex, applicant_sex_observed, co_applicant_sex_observed, applicant_age,
co_applicant_age, applicant_age_above_62, co_applicant_age_above_62, applicant_credit_score_type,
co_applicant_credit_score_type
-- The 33 fields of an applicant profile, in the order in which they are hashed.
