WITH cleaned_ids AS (
  SELECT *, regexp_replace(upper(replace(regexp_replace(Id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'ß', 'SS')),
                           '[[:punct:]]', '', 'g') AS x_id
  FROM report
),
people AS (
  SELECT "Date", CASE WHEN regexp_full_match(x_id, '[A-Z]+') THEN x_id ELSE Id END AS PersonId, count(*) AS spellings,
         sum(Bonus) AS PaidBonus, sum(TotalSales) AS Sales, sum(NumberOfCalls) AS Calls
  FROM cleaned_ids GROUP BY ALL
),
merged AS (
  SELECT *, row_number() OVER (PARTITION BY "Date" ORDER BY Sales DESC, Calls DESC, PersonId) AS Place FROM people
),
paid AS (
  SELECT *, round(CAST(Sales AS DECIMAL(28,2)) * CAST(0.10 AS DECIMAL(9,6)), 2)
            + coalesce([550, 250, 100, 70, 30][Place], 0) AS MergedBonus
  FROM merged
)
SELECT "Date", PersonId, spellings, CAST(PaidBonus AS DECIMAL(28,2)) AS PaidBonus, CAST(MergedBonus AS DECIMAL(28,2)) AS MergedBonus
FROM paid WHERE MergedBonus <> PaidBonus
