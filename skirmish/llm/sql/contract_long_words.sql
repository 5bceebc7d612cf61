-- The same tokens as contract_words.sql, for words on which one contraction a step would be quadratic.
-- A step takes all the turns that would follow each other: it contracts the pairs of the lowest rank
-- from left to right, up to the first one whose result could form a pair of a lower rank still.
WITH RECURSIVE parts(word, start, token, done) AS (
    SELECT word, start, token, false FROM word_bytes
    UNION ALL (
        WITH live AS (
            SELECT word, start, token, row_number() OVER along AS place, lag(token) OVER along AS earlier,
                   lead(token) OVER along AS partner, lead(token, 2) OVER along AS later
            FROM parts WHERE NOT done
            WINDOW along AS (PARTITION BY word ORDER BY start)
        ), pairs AS (
            SELECT live.*, rank, min(rank) OVER (PARTITION BY word) AS lowest
            FROM live LEFT JOIN merges ON merges.head = token AND merges.tail = partner
        ), turns AS (
            -- Of a run of overlapping pairs, every other one gets its turn.
            SELECT *, (place - max(if(rank = lowest, 0, place)) OVER (PARTITION BY word ORDER BY start)) % 2 = 1 AS due
            FROM pairs
        ), taken AS (
            SELECT word, start, token, lowest,
                   due AND place <= coalesce(
                       min(if(due AND least(leftward.rank, rightward.rank, doubled.rank) < lowest, place, NULL))
                           OVER (PARTITION BY word),
                       place) AS contracts
            FROM turns
            LEFT JOIN merges AS leftward ON leftward.head = earlier AND leftward.tail = lowest
            LEFT JOIN merges AS rightward ON rightward.head = lowest AND rightward.tail = later
            LEFT JOIN merges AS doubled ON doubled.head = lowest AND doubled.tail = lowest
        )
        SELECT word, start, if(contracts, lowest, token), lowest IS NULL
        FROM taken
        QUALIFY NOT lag(contracts, 1, false) OVER (PARTITION BY word ORDER BY start)
    )
)
SELECT start, token FROM parts WHERE done
