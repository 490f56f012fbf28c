-- uses: received_by_address, spent_by_address
SELECT address, r.value - s.value AS value
FROM received_by_address r JOIN spent_by_address s USING (address)
