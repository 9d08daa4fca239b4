-- uses: hub_routing_stream
SELECT * EXCLUDE (target_table, rate, quality, rr_interval)
FROM hub_routing_stream
WHERE target_table = 'skintemperature'
