-- uses: envelope_collector_stream
WITH counts AS (
    SELECT *, event_type IN ('tracking', 'heartrate', 'barometer', 'ambientlight',
        'skintemperature', 'uv', 'rrinterval') AS goes_on
    FROM envelope_collector_stream
)
SELECT collector, window_ms, device_id,
    coalesce(sum(readings) FILTER (goes_on), 0)::BIGINT AS sent,
    coalesce(sum(readings) FILTER (NOT goes_on), 0)::BIGINT AS withheld,
    coalesce(string_agg(format('{}({} on {});', event_type, readings, readings), ''
        ORDER BY event_type) FILTER (goes_on), '') AS sent_text,
    coalesce(string_agg(format('{}({});', event_type, readings), ''
        ORDER BY event_type) FILTER (NOT goes_on), 'nil(0 on 0);') AS withheld_text
FROM counts
GROUP BY ALL
