-- uses: spent_by_address, spent_by_spender
SELECT address, b.value AS spent_bulk, coalesce(f.value, 0) AS spent_follow,
       spent_bulk - spent_follow AS difference
FROM spent_by_address b
LEFT JOIN (SELECT address, sum(value)::BIGINT AS value FROM spent_by_spender GROUP BY address) f
    USING (address)
WHERE difference <> 0
