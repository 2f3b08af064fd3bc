SELECT
    date_knowledge + 1 AS fc_month,
    mapped_peril AS segment,
    date_knowledge AS valuation_date,
    if(mapped_peril = 'Water', 12, 18) AS horizon
FROM (SELECT DISTINCT date_knowledge FROM claims WHERE date_knowledge = last_day(date_knowledge)),
    (SELECT DISTINCT mapped_peril FROM peril_map WHERE mapped_peril IS NOT NULL)
