-- What each materialization read.
-- uses: record_inputs
SELECT * FROM record_inputs
