-- uses: envelope_readings
WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (PARTITION BY collector ORDER BY received_ms, request_id) AS n
    FROM (SELECT DISTINCT request_id, collector, received_ms FROM envelope_checks WHERE event_no > 0)
), flushes AS (
    SELECT collector, 0::BIGINT AS flush_no, 0::BIGINT AS n, received_ms AS at_ms
    FROM numbered WHERE n = 1
    UNION ALL
    SELECT collector, flush_no + 1, min(r.n), min(r.received_ms)
    FROM flushes f JOIN numbered r USING (collector)
    WHERE r.received_ms > f.at_ms + 60000
    GROUP BY collector, flush_no
), batches AS (
    SELECT collector, n + 1 AS n, flush_no + 1 AS flush_no,
        lead(at_ms) OVER (PARTITION BY collector ORDER BY at_ms) AS flushed_ms
    FROM flushes
)
SELECT collector, flush_no, device_id, event_type, flushed_ms, count(*) AS readings
FROM numbered ASOF JOIN batches USING (collector, n)
JOIN envelope_readings USING (request_id, collector)
GROUP BY ALL
