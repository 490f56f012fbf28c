SELECT block_id, hex(hash) AS display_order,
       array_to_string(list_reverse(regexp_extract_all(hex(hash), '..')), '') AS file_order
FROM stored_trxs
