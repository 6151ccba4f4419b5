WITH heights AS (
  SELECT *, sum(sign(TotalSales)) OVER w AS height FROM calls WHERE TotalSales <> 0
  WINDOW w AS (PARTITION BY Id, Name, Surname, abs(TotalSales) ORDER BY EventTime, topic, "partition", "offset")
),
stacks AS (
  SELECT *, least(0, min(height) OVER w) AS lowest, least(0, min(height) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS before_it
  FROM heights
  WINDOW w AS (PARTITION BY Id, Name, Surname, abs(TotalSales) ORDER BY EventTime, topic, "partition", "offset")
),
-- A sale and the refund that cancels it stand at the same level, one after the other.
levels AS (
  SELECT *, CASE WHEN TotalSales > 0 THEN height - lowest WHEN lowest = coalesce(before_it, 0) THEN height + 1 - lowest END AS level FROM stacks
),
matched AS (
  SELECT *, CASE WHEN TotalSales < 0 AND level IS NOT NULL THEN lag(Day) OVER (
    PARTITION BY Id, Name, Surname, abs(TotalSales), level ORDER BY EventTime, topic, "partition", "offset") END AS sale_day
  FROM levels
),
counted AS (
  SELECT coalesce(sale_day, calls.Day) AS "Date", calls.Id, calls.Name, calls.Surname, sum(calls.NumberOfCalls) AS Calls, sum(calls.TotalSales) AS Sales
  FROM calls LEFT JOIN matched USING (topic, "partition", "offset") GROUP BY ALL
),
places AS (
  SELECT *, row_number() OVER (PARTITION BY "Date" ORDER BY Sales DESC, Calls DESC, Id, Name, Surname) AS Place FROM counted
),
corrected AS (
  SELECT "Date", Id, Name, Surname, round(CAST(Sales AS DECIMAL(28,2)) * CAST(0.10 AS DECIMAL(9,6)), 2)
         + coalesce([550, 250, 100, 70, 30][Place], 0) AS CorrectedBonus
  FROM places
)
SELECT "Date", Id, Name, Surname, CAST(coalesce(Bonus, 0) AS DECIMAL(28,2)) AS PaidBonus,
       CAST(coalesce(CorrectedBonus, 0) AS DECIMAL(28,2)) AS CorrectedBonus,
       CAST(coalesce(CorrectedBonus, 0) - coalesce(Bonus, 0) AS DECIMAL(28,2)) AS Adjustment
FROM report FULL JOIN corrected USING ("Date", Id, Name, Surname)
WHERE coalesce(CorrectedBonus, 0) <> coalesce(Bonus, 0)
