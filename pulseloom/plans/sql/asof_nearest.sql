-- uses: vitals_dedupe_stream
WITH candidates AS (FROM vitals_dedupe_stream WHERE event_type = 'heartrate')
SELECT p.user_id, p.device_id, p.time_stamp, p.measure AS rr_interval,
    if(2 * p.time_stamp <= b.time_stamp + a.time_stamp, b.time_stamp, a.time_stamp) AS matched_time_stamp,
    if(matched_time_stamp = b.time_stamp, b.measure, a.measure)::INTEGER AS rate
FROM (FROM vitals_dedupe_stream WHERE event_type = 'rrinterval') p
ASOF LEFT JOIN candidates b
    ON b.user_id = p.user_id AND b.device_id = p.device_id AND b.time_stamp < p.time_stamp
ASOF LEFT JOIN candidates a
    ON a.user_id = p.user_id AND a.device_id = p.device_id AND a.time_stamp >= p.time_stamp
