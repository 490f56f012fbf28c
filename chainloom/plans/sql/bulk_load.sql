-- uses: feed_accounts
SELECT * FROM feed_accounts
