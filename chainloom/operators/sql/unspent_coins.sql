-- The coins that no input names.
-- uses: coins
SELECT c.* FROM coins c ANTI JOIN stored_inputs i ON i.in_hash = c.tx_hash AND i.in_index = c.index
