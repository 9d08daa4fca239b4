-- uses: vitals_dedupe_stream
SELECT p.user_id, p.device_id, p.time_stamp, p.measure AS temperature,
    a.time_stamp AS matched_time_stamp, a.measure::INTEGER AS rate
FROM (FROM vitals_dedupe_stream WHERE event_type = 'skintemperature') p
ASOF LEFT JOIN (FROM vitals_dedupe_stream WHERE event_type = 'heartrate') a
    ON a.user_id = p.user_id AND a.device_id = p.device_id AND a.time_stamp >= p.time_stamp
