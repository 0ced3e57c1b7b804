coalesce(MAP {'1': 'Home purchase', '2': 'Home improvement', '31': 'Refinancing',
    '32': 'Cash-out refinancing', '4': 'Other purpose', '5': 'Not applicable'}[loan_purpose], 'Unknown')
