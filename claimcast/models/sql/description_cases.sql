SELECT
    tbl_source,
    claim_number,
    peril,
    mapped_segment,
    coalesce(mapped_segment IS NOT NULL AND date_first_notice_of_loss < '2020-10-01', false)
        AS teaches
FROM claims
LEFT JOIN (
    SELECT raw_peril AS peril, any_value(mapped_peril) AS mapped_segment
    FROM peril_map
    GROUP BY ALL
    HAVING count(DISTINCT mapped_peril) = 1
) USING (peril)
WHERE date_knowledge = '2021-03-31' AND loss_description != ''
