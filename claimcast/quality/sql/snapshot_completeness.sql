SELECT
    date_knowledge,
    tbl_source,
    any_value(newest - date_knowledge)::INTEGER AS follow_up_days,
    count(*) AS notified_claims,
    if(follow_up_days > 0, count(*) FILTER (first_seen > date_knowledge), NULL) AS missing_claims,
    missing_claims / notified_claims AS missing_share
FROM (SELECT DISTINCT date_knowledge, max(date_knowledge) OVER () AS newest FROM claims)
JOIN (
    SELECT tbl_source, min(date_first_notice_of_loss) AS notified, min(date_knowledge) AS first_seen
    FROM claims
    WHERE tbl_source IS NOT NULL AND claim_number IS NOT NULL
    GROUP BY tbl_source, claim_number
) ON last_day(notified) = last_day(date_knowledge) AND notified <= date_knowledge
GROUP BY date_knowledge, tbl_source
