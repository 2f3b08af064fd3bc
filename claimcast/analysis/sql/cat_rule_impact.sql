-- uses: reviewed_claims
SELECT
    date_knowledge,
    peril_group,
    CASE
        WHEN cat_ind IS NOT NULL THEN if(cat_ind, 'override_yes', 'override_no')
        WHEN NOT presumed_cat THEN 'none'
        ELSE if(peril IN ('wind', 'hail'), 'wind_hail', 'cat_code')
    END AS rule,
    coalesce(sum(c.claim_count), 0) AS claim_count,
    coalesce(sum(c.claim_count) FILTER ((cat = 'Y') != presumed_cat), 0) AS flipped_count,
    coalesce(sum(c.claim_count) FILTER (last_day(recoded_loss_date) != last_day(date_of_loss)), 0)
        AS moved_count
FROM reviewed_claims c
GROUP BY ALL
