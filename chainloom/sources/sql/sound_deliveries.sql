-- The deliveries that break no rule.
-- uses: feed_faults
SELECT * FROM chain_feed WHERE arrival_id NOT IN (SELECT arrival_id FROM feed_faults)
