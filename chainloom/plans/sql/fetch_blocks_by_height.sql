-- uses: fetched_transactions
SELECT height, tx_pos, block_hash, txid, size AS txsize, len(vin)::INT AS ins,
       len(vout)::INT AS outs, coalesce(list_sum([o.value FOR o IN vout]), 0)::BIGINT AS value_total
FROM fetched_transactions
