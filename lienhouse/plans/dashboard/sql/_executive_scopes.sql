(SELECT scope_year::BIGINT AS scope_year, scope_state, scope_purpose
FROM unnest([0, 2023, 2024, 2025]) years (scope_year),
    unnest(['ALL', 'CA', 'FL', 'IL', 'NY', 'TX']) states (scope_state),
    unnest(['ALL', '1', '2', '31', '32', '4', '5']) purposes (scope_purpose))
