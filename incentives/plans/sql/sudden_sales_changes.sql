WITH cleaned_ids AS (
  SELECT *, regexp_replace(upper(replace(regexp_replace(Id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'ß', 'SS')),
                           '[[:punct:]]', '', 'g') AS x_id
  FROM calls
),
people AS (SELECT *, CASE WHEN regexp_full_match(x_id, '[A-Z]+') THEN x_id ELSE Id END AS PersonId FROM cleaned_ids),
span AS (SELECT min(Day) AS first_day, max(Day) AS last_day FROM people),
calendar AS (SELECT CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS Day FROM span),
grid AS (
  SELECT p.PersonId, c.Day, coalesce(sum(s.TotalSales), 0) AS sales
  FROM (SELECT DISTINCT PersonId FROM people) p CROSS JOIN calendar c LEFT JOIN people s ON s.PersonId = p.PersonId AND s.Day = c.Day
  GROUP BY ALL
),
weeks AS (
  SELECT d.PersonId, d.Day, sum(g.sales) FILTER (g.Day < d.Day) AS before_sales, sum(g.sales) FILTER (g.Day >= d.Day) AS after_sales
  FROM grid d JOIN grid g ON g.PersonId = d.PersonId AND g.Day BETWEEN d.Day - 7 AND d.Day + 6, span
  WHERE d.Day - 7 >= first_day AND d.Day + 6 <= last_day GROUP BY ALL
),
spreads AS (
  SELECT d.PersonId, d.Day, stddev_samp(CAST(g.sales - e.sales AS DOUBLE)) AS s
  FROM weeks d JOIN grid g ON g.PersonId = d.PersonId AND g.Day BETWEEN d.Day AND d.Day + 6
  JOIN grid e ON e.PersonId = d.PersonId AND e.Day = g.Day - 7 GROUP BY ALL
)
SELECT w.PersonId, w.Day AS "Date", CAST(before_sales AS DECIMAL(28,2)) AS Before, CAST(after_sales AS DECIMAL(28,2)) AS After
FROM weeks w JOIN spreads USING (PersonId, Day)
WHERE after_sales <> before_sales AND abs(after_sales - before_sales) >= 4 * s * sqrt(7)
  AND NOT EXISTS (
    FROM weeks o WHERE o.PersonId = w.PersonId AND o.Day <> w.Day AND abs(o.Day - w.Day) <= 6
      AND (abs(o.after_sales - o.before_sales) > abs(w.after_sales - w.before_sales)
           OR abs(o.after_sales - o.before_sales) = abs(w.after_sales - w.before_sales) AND o.Day < w.Day))
