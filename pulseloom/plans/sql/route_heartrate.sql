-- uses: hub_routing_stream
SELECT * EXCLUDE (target_table, rr_interval, temperature)
FROM hub_routing_stream
WHERE target_table = 'heartrate'
