-- uses: reported_frequency
WITH pooled AS (
    SELECT
        fc_month,
        segment,
        own.accounting_month,
        count(*) AS months_used,
        sum(past.reported_claims) AS reported_claims,
        sum(coalesce(past.earned_exposure, 0)) AS earned_exposure,
        sum(past.reported_claims) / nullif(sum(past.earned_exposure)::DOUBLE, 0) AS frequency
    FROM reported_frequency own
    JOIN reported_frequency past USING (fc_month, segment)
    WHERE date_diff('month', past.accounting_month, own.accounting_month) BETWEEN 0 AND 11
    GROUP BY ALL
)
SELECT own.*, own.frequency / nullif(past.frequency, 0) AS year_on_year
FROM pooled own
LEFT JOIN pooled past
    ON past.fc_month = own.fc_month
    AND past.segment = own.segment
    AND past.accounting_month = own.accounting_month - INTERVAL 12 MONTH
