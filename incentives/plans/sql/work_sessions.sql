WITH cleaned_ids AS (
  SELECT *, regexp_replace(upper(replace(regexp_replace(Id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'ß', 'SS')),
                           '[[:punct:]]', '', 'g') AS x_id
  FROM calls
),
people AS (SELECT *, CASE WHEN regexp_full_match(x_id, '[A-Z]+') THEN x_id ELSE Id END AS PersonId FROM cleaned_ids),
steps AS (
  SELECT *, EventTime - lag(EventTime) OVER (PARTITION BY PersonId ORDER BY EventTime) > INTERVAL 60 MINUTE AS starts FROM people
),
numbered AS (
  SELECT *, count(*) FILTER (starts) OVER (PARTITION BY PersonId ORDER BY EventTime RANGE UNBOUNDED PRECEDING) AS session FROM steps
)
SELECT PersonId, min(EventTime) AS SessionStart, max(EventTime) AS SessionEnd, CAST(sum(NumberOfCalls) AS BIGINT) AS NumberOfCalls,
       CAST(sum(TotalSales) AS DECIMAL(28,2)) AS TotalSales
FROM numbered GROUP BY PersonId, session
