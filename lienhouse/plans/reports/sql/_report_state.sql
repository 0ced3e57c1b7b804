CASE WHEN coalesce(state_code, '') = '' THEN 'Unknown' ELSE @state_name(state_code) END
