-- Every way to cut a token into two tokens: two neighbours may merge if together they spell a token.
CREATE TABLE merges AS
WITH cuts AS (
    SELECT rank, spelling, unnest(range(1, length(spelling))) AS cut FROM vocabulary
)
SELECT head.rank AS head, tail.rank AS tail, cuts.rank
FROM cuts
JOIN vocabulary AS head ON head.spelling = left(cuts.spelling, cuts.cut)
JOIN vocabulary AS tail ON tail.spelling = substr(cuts.spelling, cuts.cut + 1)
