-- The bytes of each sequence of tokens, one character per byte.
SELECT sequence, count(*) AS n_known, string_agg(spelling, '' ORDER BY place) AS spelling
FROM sequences JOIN vocabulary USING (rank)
GROUP BY sequence
