-- uses: missing_heights
SELECT height, (row_number() OVER (ORDER BY height))::INT AS place, count(*) OVER () AS backlog
FROM missing_heights
QUALIFY place <= 10
