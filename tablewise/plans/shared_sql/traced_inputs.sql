-- The reads through which times are handed on: those of all records but the ones of time-only assets.
-- uses: record_inputs
SELECT i.event_id, i.input_event_id
FROM record_inputs i JOIN asset_records r ON r.id = i.event_id
WHERE r.shape <> 'time' AND i.input_event_id IS NOT NULL
