-- The transactions of the complete blocks whose height is not stored.
-- uses: listed_transactions
SELECT * FROM listed_transactions
WHERE height NOT IN (SELECT id FROM stored_blocks)
  AND height NOT IN (SELECT height FROM listed_transactions WHERE reply_id IS NULL)
