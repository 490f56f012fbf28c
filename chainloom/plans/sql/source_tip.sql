-- uses: sound_deliveries
SELECT max(height) AS source_tip FROM sound_deliveries
