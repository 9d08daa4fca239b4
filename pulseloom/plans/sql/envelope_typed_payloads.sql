-- uses: envelope_checks
WITH members AS (
    SELECT request_id, event_no, event_type, event_type || '.' || k AS f,
        CASE WHEN regexp_full_match(data ->> k, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
            THEN list_filter([(data ->> k)::DOUBLE], lambda v: isfinite(v))[1] END AS number,
        CASE WHEN json_type(data, k) = 'DOUBLE' THEN try_cast(trunc(number) AS BIGINT)
            WHEN regexp_full_match(data ->> k, '-?(0|[1-9]\d*)')
            THEN try_cast(data ->> k AS BIGINT) END AS big,
        try_cast(big AS INTEGER) AS small
    FROM envelope_checks, unnest(json_keys(data)) AS keys(k)
    WHERE reason IS NULL
)
SELECT request_id, event_no, event_type,
    max(number) FILTER (f IN ('accelerometer.x', 'gyroscope.x')) AS x,
    max(number) FILTER (f IN ('accelerometer.y', 'gyroscope.y')) AS y,
    max(number) FILTER (f IN ('accelerometer.z', 'gyroscope.z')) AS z,
    max(number) FILTER (f IN ('barometer.temperature', 'skintemperature.temperature')) AS temperature,
    max(number) FILTER (f = 'barometer.airPressure') AS air_pressure,
    max(small) FILTER (f = 'ambientlight.brightness') AS brightness,
    max(small) FILTER (f = 'heartrate.rate') AS rate,
    max(small) FILTER (f = 'heartrate.quality') AS quality,
    max(number) FILTER (f = 'rrinterval.interval') AS rr_interval,
    max(small) FILTER (f = 'uv.index') AS uv_index,
    max(big) FILTER (f = 'pedometer.totalSteps') AS total_steps,
    max(big) FILTER (f = 'calorie.calories') AS calories,
    max(big) FILTER (f = 'distance.totalDistance') AS total_distance,
    max(small) FILTER (f = 'distance.currentMotion') AS current_motion,
    max(number) FILTER (f = 'distance.speed') AS speed,
    max(number) FILTER (f = 'distance.pace') AS pace,
    max(number) FILTER (f = 'altimeter.rate') AS climb_rate,
    max(big) FILTER (f = 'altimeter.stepsAscended') AS steps_ascended,
    max(big) FILTER (f = 'altimeter.stepsDescended') AS steps_descended,
    max(big) FILTER (f = 'altimeter.flightsAscended') AS flights_ascended,
    max(big) FILTER (f = 'altimeter.flightsDescended') AS flights_descended,
    max(big) FILTER (f = 'altimeter.totalGain') AS total_gain,
    max(big) FILTER (f = 'altimeter.totalLoss') AS total_loss,
    max(big) FILTER (f = 'altimeter.steppingGain') AS stepping_gain,
    max(big) FILTER (f = 'altimeter.steppingLoss') AS stepping_loss
FROM members
GROUP BY ALL
