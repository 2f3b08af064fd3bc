-- uses: reviewed_claims
SELECT
    date_knowledge,
    tbl_source,
    claim_number,
    policy_id,
    accident_month,
    claim_count,
    CASE
        WHEN policy_id IS NULL THEN 'no_policy'
        WHEN counted_rows IS NULL THEN 'no_premium_row'
        WHEN counted_rows = 0 THEN 'excluded_carrier'
        WHEN coalesce(exposure, 0) <= 0 THEN 'no_exposure'
    END AS reason
FROM reviewed_claims
LEFT JOIN (
    SELECT
        date_knowledge,
        policy_id,
        date_calendar_month_accounting_basis AS accident_month,
        count(*) FILTER (carrier != 'ostrevane') AS counted_rows,
        sum(earned_exposure) FILTER (carrier != 'ostrevane') AS exposure
    FROM premiums
    GROUP BY ALL
) USING (date_knowledge, policy_id, accident_month)
WHERE cat = 'N' AND accident_month IS NOT NULL AND reason IS NOT NULL
