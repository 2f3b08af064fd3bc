-- uses: reported_frequency
SELECT
    fc_month,
    segment,
    count(report_month) AS months_used,
    avg(reported_freq_ee) AS avg_reported_freq_ee,
    stddev_samp(reported_freq_ee) AS std_reported_freq_ee,
    avg(reported_freq_pif) AS avg_reported_freq_pif,
    stddev_samp(reported_freq_pif) AS std_reported_freq_pif
FROM resolved_runs
LEFT JOIN (FROM reported_frequency WHERE report_month >= '2019-01-01') USING (fc_month, segment)
GROUP BY ALL
