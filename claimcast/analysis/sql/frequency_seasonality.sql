-- uses: reported_frequency
SELECT
    fc_month,
    segment,
    month(report_month)::INT AS calendar_month,
    count(*) AS months_used,
    avg(reported_freq_pif) AS avg_frequency,
    avg(reported_freq_pif) / nullif(any_value(overall), 0) AS seasonal_index
FROM (
    SELECT *, avg(reported_freq_pif) OVER (PARTITION BY fc_month, segment) AS overall
    FROM reported_frequency
    WHERE report_month >= '2019-01-01' AND reported_freq_pif IS NOT NULL
)
GROUP BY ALL
