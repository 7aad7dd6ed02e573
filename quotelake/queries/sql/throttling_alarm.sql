WITH breaches AS (
    SELECT resource_name, time_bucket(INTERVAL 5 MINUTE, timezone('UTC', observed_at)) AS period_start, sum(amount) AS total
    FROM metric_points
    WHERE metric_name = 'throttled_writes' AND isfinite(amount)
    GROUP BY ALL
    HAVING total > 10
)
SELECT later.*, earlier.total AS previous_total
FROM breaches later
JOIN breaches earlier ON earlier.resource_name = later.resource_name
    AND earlier.period_start = later.period_start - INTERVAL 5 MINUTE
