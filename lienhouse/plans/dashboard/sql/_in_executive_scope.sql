scope_year IN (0, activity_year) AND scope_state IN ('ALL', state_code)
    AND scope_purpose IN ('ALL', loan_purpose)
