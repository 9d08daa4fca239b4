-- uses: vitals_dedupe_stream
WITH candidates AS (FROM vitals_dedupe_stream WHERE event_type = 'skintemperature')
SELECT p.user_id, p.device_id, p.time_stamp, p.measure::INTEGER AS rate,
    CASE WHEN a.measure IS NOT NULL THEN coalesce(b.time_stamp, a.time_stamp) END AS matched_time_stamp,
    CASE WHEN a.measure IS NOT NULL THEN coalesce(b.measure, a.measure) END AS temperature
FROM (FROM vitals_dedupe_stream WHERE event_type = 'heartrate') p
ASOF LEFT JOIN candidates b
    ON b.user_id = p.user_id AND b.device_id = p.device_id AND b.time_stamp < p.time_stamp
ASOF LEFT JOIN candidates a
    ON a.user_id = p.user_id AND a.device_id = p.device_id AND a.time_stamp >= p.time_stamp
