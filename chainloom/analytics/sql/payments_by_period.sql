-- The address and period of every output row that has both.
-- uses: tx_heights
SELECT address, period FROM stored_outputs JOIN tx_heights USING (tx_hash)
WHERE address IS NOT NULL AND period IS NOT NULL
