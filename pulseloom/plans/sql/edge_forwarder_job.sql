-- uses: edge_forwarder_stream
SELECT * EXCLUDE (batch_position, released_ms) FROM edge_forwarder_stream
