WITH steps AS (
    SELECT date_knowledge AS later, lag(date_knowledge) OVER (ORDER BY date_knowledge) AS earlier
    FROM (SELECT DISTINCT date_knowledge FROM premiums)
), balances AS (
    SELECT
        date_knowledge, policy_id, date_calendar_month_accounting_basis AS accounting_month,
        sum(earned_base) AS base, sum(earned_exposure) AS exposure
    FROM premiums
    WHERE policy_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    later AS date_knowledge,
    policy_id,
    accounting_month,
    earlier AS previous_knowledge,
    coalesce(closing.base, 0) - coalesce(opening.base, 0) AS earned_base_change,
    coalesce(closing.exposure, 0) - coalesce(opening.exposure, 0) AS earned_exposure_change
FROM (FROM steps JOIN balances ON date_knowledge = earlier) opening
FULL JOIN (FROM steps JOIN balances ON date_knowledge = later) closing
    USING (earlier, later, policy_id, accounting_month)
WHERE accounting_month <= earlier AND (earned_base_change != 0 OR earned_exposure_change != 0)
