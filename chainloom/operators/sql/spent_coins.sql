-- Each coin once for every transaction that spends it.
-- uses: coins
SELECT DISTINCT c.*, i.tx_hash AS spender
FROM coins c JOIN stored_inputs i ON i.in_hash = c.tx_hash AND i.in_index = c.index
