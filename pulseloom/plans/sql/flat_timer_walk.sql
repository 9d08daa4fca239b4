-- Each flat post with the batch it falls in, found by following the timer request by request.
-- uses: flat_checks
WITH RECURSIVE numbered AS (
    SELECT request_id, collector, received_ms, device_id, event_type, reason,
        row_number() OVER (PARTITION BY collector ORDER BY received_ms, request_id) AS n
    FROM flat_checks
), starts AS (
    SELECT collector, 1::BIGINT AS flush_no, n, received_ms AS opened_ms FROM numbered WHERE n = 1
    UNION ALL
    SELECT collector, flush_no + 1, min(r.n), min(r.received_ms)
    FROM starts s JOIN numbered r USING (collector)
    WHERE r.received_ms > s.opened_ms + 10000
    GROUP BY collector, flush_no
), batches AS (
    SELECT *, lead(opened_ms) OVER (PARTITION BY collector ORDER BY n) AS flushed_ms FROM starts
)
SELECT * FROM numbered ASOF JOIN batches USING (collector, n)
