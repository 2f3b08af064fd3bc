-- uses: weighted_claims, resolved_runs
SELECT
    *,
    claim_count / nullif(sum(claim_count) OVER (PARTITION BY fc_month, segment), 0)
        AS percent_reported_by_lag_month
FROM (
    SELECT
        run.fc_month,
        run.segment,
        date_diff(
            'month', coalesce(r.recoded_loss_date, c.date_of_loss), c.date_first_notice_of_loss
        )::INT AS lag_month,
        sum(c.claim_count) AS claim_count
    FROM resolved_runs run
    JOIN weighted_claims c ON c.date_knowledge = run.valuation_date AND c.peril_group = run.segment
    LEFT JOIN cat_coding r
        ON r.claim_number::VARCHAR
            = if(c.tbl_source = 'tpa_padded', trim(c.claim_number, '0'), c.claim_number)
    WHERE NOT coalesce(r.cat_ind, c.cat_code IS NOT NULL OR c.peril IN ('wind', 'hail'), false)
    GROUP BY ALL
)
