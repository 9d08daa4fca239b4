-- uses: flat_checks
WITH placed AS (
    SELECT *, j -> 'locationOfHandheld' AS place,
        [CASE WHEN (len(json_keys(place)) > 0) IS NOT TRUE THEN 0
            WHEN regexp_full_match(place ->> k, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
            THEN list_filter([(place ->> k)::DOUBLE], lambda v: isfinite(v))[1] END
            FOR k IN ['longitude', 'latitude']] AS degrees
    FROM flat_checks
    WHERE length(user_id) > 1 AND length(device_id) > 1
)
SELECT request_id, device_id, user_id,
    CASE WHEN json_type(j, 'macAddress') = 'VARCHAR' AND (j ->> 'macAddress') <> ''
        THEN lower(j ->> 'macAddress') ELSE '00:00:00:00:00:00' END AS mac_address,
    degrees[1] AS longitude, degrees[2] AS latitude,
    floor(received_ms / 1000)::BIGINT AS ts_utc_epoch,
    strftime(make_timestamp(ts_utc_epoch * 1000000), '%Y-%m-%dT%H:%M:%S') AS ts_utc_iso
FROM placed
