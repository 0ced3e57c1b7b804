CASE WHEN income >= 250 THEN '$250K+' WHEN income >= 150 THEN '$150K-$249K'
    WHEN income >= 100 THEN '$100K-$149K' WHEN income >= 50 THEN '$50K-$99K'
    WHEN income < 50 THEN 'Under $50K' ELSE 'Income not reported' END
