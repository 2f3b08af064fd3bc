-- uses: segment_claims, resolved_runs
SELECT r.fc_month, r.horizon, c.*
FROM resolved_runs r
JOIN segment_claims c ON c.date_knowledge = r.valuation_date AND c.segment = r.segment
