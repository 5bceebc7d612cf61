WITH visits AS (
    SELECT *, min(week) OVER (PARTITION BY device_id) AS cohort_week
    FROM (SELECT DISTINCT device_id, date_trunc('week', arrival_date)::DATE AS week
          FROM delayed WHERE device_id IS NOT NULL)
), grid AS (
    SELECT cohort_week, count(DISTINCT device_id) AS cohort_size,
           unnest(generate_series(0, ((SELECT max(week) FROM visits) - cohort_week) // 7))::INT AS weeks_later
    FROM visits GROUP BY cohort_week
)
SELECT g.cohort_week, weeks_later, cohort_size, count(device_id) AS nb_active,
       nb_active / cohort_size AS retention
FROM grid g LEFT JOIN visits v ON v.cohort_week = g.cohort_week AND week = g.cohort_week + 7 * weeks_later
GROUP BY g.cohort_week, weeks_later, cohort_size
