SELECT sender, count(*) FILTER (status_code = 204) AS sent, count(*) - sent AS failed,
    max(sent_ms) - min(sent_ms) AS duration_ms,
    sent / (nullif(duration_ms, 0) / 1000) AS sent_per_second,
    format('{} Hours {} Minutes {} Seconds', duration_ms // 3600000, duration_ms % 3600000 // 60000,
        duration_ms % 60000 // 1000) AS elapsed
FROM (SELECT DISTINCT * FROM delivery_log)
GROUP BY sender
