-- uses: reported_frequency
WITH points AS (
    SELECT
        fc_month, segment,
        date_diff('month', fc_month, report_month) AS t, ln(reported_freq_pif) AS y
    FROM reported_frequency
    WHERE report_month >= '2019-01-01' AND reported_freq_pif > 0
), lines AS (
    SELECT
        fc_month, segment, count(*) AS months_used,
        covar_pop(t, y) / var_pop(t) AS slope, avg(y) - slope * avg(t) AS intercept
    FROM points
    GROUP BY fc_month, segment
    HAVING months_used >= 2
)
SELECT
    fc_month,
    segment,
    (date_trunc('month', fc_month) + to_months(ahead::INT))::DATE AS report_month,
    months_used,
    exp(12 * slope) AS annual_trend_factor,
    exp(intercept + slope * ahead) AS predicted_frequency
FROM lines, range(12) AS months (ahead)
