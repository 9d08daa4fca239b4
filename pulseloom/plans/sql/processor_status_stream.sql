-- uses: processor_state_timeline
SELECT message_id, t.processor_name, query_id, state_before AS answer
FROM processor_state_timeline t JOIN control_commands USING (message_id)
WHERE outcome = 'answered'
