SELECT resource_name, date_trunc('hour', timezone('UTC', observed_at)) AS period_start, count(*) AS points,
    sum(amount) AS total, if(sum(amount) > 5, 'ALARM', 'OK') AS state
FROM metric_points
WHERE metric_name = 'failed_tasks' AND isfinite(amount)
GROUP BY ALL
