(SELECT lei, CASE
    WHEN coalesce(trim(lender_name, ' '), '') = '' THEN lei
    WHEN count(*) OVER (PARTITION BY trim(lender_name, ' ')) = 1 THEN trim(lender_name, ' ')
    ELSE trim(lender_name, ' ') || ' (' || lei[-6:] || ')' END AS label
FROM lenders)
