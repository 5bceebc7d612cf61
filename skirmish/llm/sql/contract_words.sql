-- The tokens of each word. A row is a token from byte `start` to `stop`.
-- Each step contracts the leftmost pair of the lowest rank in every word, until a word has no pair left.
WITH RECURSIVE parts(word, start, stop, token, done) AS (
    SELECT word, start, start + 1, token, false FROM word_bytes
    UNION ALL (
        WITH live AS MATERIALIZED (
            SELECT word, start, stop, token FROM parts WHERE NOT done
        ), pairs AS (
            SELECT head.word, merges.rank::BIGINT << 32 | head.stop AS turn, tail.stop
            FROM live AS head
            JOIN live AS tail ON tail.word = head.word AND tail.start = head.stop
            JOIN merges ON merges.head = head.token AND merges.tail = tail.token
        ), best AS (
            SELECT word, (min(turn) >> 32)::INTEGER AS rank, (min(turn) & 4294967295)::INTEGER AS seam,
                   arg_min(stop, turn) AS stop
            FROM pairs GROUP BY word
        )
        SELECT word, start, if(live.stop = seam, best.stop, live.stop), if(live.stop = seam, rank, token), seam IS NULL
        FROM live LEFT JOIN best USING (word)
        WHERE start IS DISTINCT FROM seam
    )
)
SELECT start, token FROM parts WHERE done
