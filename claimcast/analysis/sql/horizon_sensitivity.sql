-- uses: lag_distribution, segment_claims
WITH scenarios AS (
    SELECT fc_month, segment, valuation_date, unnest([6, 12, 18, 24]) AS horizon
    FROM resolved_runs
), shares AS (
    SELECT
        fc_month, segment, horizon, lag_month,
        claim_count / nullif(sum(claim_count) OVER scenario, 0) AS at_lag,
        sum(claim_count) OVER (scenario ORDER BY lag_month)
            / nullif(sum(claim_count) OVER scenario, 0) AS by_lag
    FROM scenarios
    JOIN lag_distribution USING (fc_month, segment)
    WHERE lag_month <= horizon
    WINDOW scenario AS (PARTITION BY fc_month, segment, horizon)
), reported AS (
    SELECT
        s.fc_month, s.segment, s.horizon,
        date_diff('month', c.accident_month, c.date_knowledge) AS age, sum(claim_count) AS so_far
    FROM scenarios s
    JOIN segment_claims c ON c.date_knowledge = s.valuation_date AND c.segment = s.segment
    WHERE age <= s.horizon
    GROUP BY ALL
), grossed_up AS (
    SELECT reported.*, round_even(so_far / nullif(by_lag, 0), 0) AS ultimate
    FROM reported
    JOIN shares USING (fc_month, segment, horizon)
    WHERE lag_month = age
), offsets (offset_tenths, added) AS (
    VALUES (5, 0.5::DOUBLE), (6, 0.6::DOUBLE)
)
SELECT
    fc_month, segment, horizon, offset_tenths,
    coalesce(ultimate, 0) AS ultimate_claims, coalesce(late, 0) AS runoff_claims
FROM (FROM scenarios, offsets)
LEFT JOIN (
    SELECT fc_month, segment, horizon, sum(ultimate) AS ultimate FROM grossed_up GROUP BY ALL
) USING (fc_month, segment, horizon)
LEFT JOIN (
    SELECT fc_month, segment, horizon, offset_tenths, sum(floor(ultimate * at_lag + added)) AS late
    FROM grossed_up JOIN shares USING (fc_month, segment, horizon), offsets
    WHERE lag_month > age
    GROUP BY ALL
) USING (fc_month, segment, horizon, offset_tenths)
