-- spent of the stored tables under the bulk rules.
-- uses: complete_outputs
SELECT o.*
FROM complete_outputs o JOIN stored_inputs i ON i.in_hash = o.tx_hash AND i.in_index = o.index
