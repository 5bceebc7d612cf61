WITH appearances AS (
    SELECT date AS fought_on, winner_faction AS faction, true AS won FROM silver_combats
    UNION ALL SELECT date, loser_faction, false FROM silver_combats
), standings AS (
    SELECT date, faction, count(*) FILTER (won AND fought_on = date) AS nb_wins,
           count(*) FILTER (won) AS total_wins,
           row_number() OVER (PARTITION BY date ORDER BY count(*) FILTER (won) DESC, faction)::INT AS place
    FROM (SELECT DISTINCT date FROM silver_combats) JOIN appearances ON fought_on <= date
    GROUP BY date, faction
)
SELECT *, lag(place) OVER (PARTITION BY faction ORDER BY date) - place AS places_gained FROM standings
