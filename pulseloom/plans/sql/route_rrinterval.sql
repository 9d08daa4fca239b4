-- uses: hub_routing_stream
SELECT * EXCLUDE (target_table, rate, quality, temperature)
FROM hub_routing_stream
WHERE target_table = 'rrinterval'
