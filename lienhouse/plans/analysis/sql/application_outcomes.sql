SELECT action_taken,
    ['Loan originated', 'Approved, not accepted', 'Denied', 'Withdrawn',
        'Closed for incompleteness', 'Purchased loan', 'Preapproval denied',
        'Preapproval approved, not accepted'][action_taken] AS action_label,
    ['Originated', 'Approved not accepted', 'Denied', 'Withdrawn', 'Incomplete', 'Purchased',
        'Preapproval denied', 'Preapproval approved'][action_taken] AS short_label,
    count(*) AS application_count,
    100 * count(*) / (SELECT count(*) FROM loan_applications) AS percentage
FROM loan_applications
GROUP BY 1
