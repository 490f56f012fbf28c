-- uses: unspent_coins, tx_heights
SELECT hex(tx_hash) AS tx_hash, index, address, value, address_count, height
FROM unspent_coins LEFT JOIN tx_heights USING (tx_hash)
