coalesce(MAP {'1': 'Male', '2': 'Female', '3': 'Information not provided',
    '4': 'Not applicable', '6': 'Both selected'}[applicant_sex], 'Unknown')
