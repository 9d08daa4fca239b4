-- uses: flat_timer_walk
SELECT collector, flush_no, opened_ms, flushed_ms, count(*) AS requests,
    count(*) FILTER (reason IS NULL) AS readings
FROM flat_timer_walk
GROUP BY ALL
