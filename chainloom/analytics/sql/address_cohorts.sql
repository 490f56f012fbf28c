-- uses: payments_by_period
WITH firsts AS (SELECT address, min(period) AS cohort FROM payments_by_period GROUP BY address)
SELECT cohort, period - cohort AS periods_later, count(DISTINCT address) AS addresses,
       addresses / any_value(size) AS retention
FROM payments_by_period
JOIN firsts USING (address)
JOIN (SELECT cohort, count(*) AS size FROM firsts GROUP BY cohort) USING (cohort)
GROUP BY cohort, period
