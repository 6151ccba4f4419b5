WITH in_time AS (
  SELECT Day AS "Date", * FROM arrived LEFT JOIN closings USING (Day) WHERE (seen_at > closed_at) IS NOT TRUE
),
paid AS (
  SELECT *, row_number() OVER (PARTITION BY "Date" ORDER BY Sales DESC, Calls DESC, Id, Name, Surname) AS Place
  FROM (SELECT "Date", Id, Name, Surname, sum(TotalSales) AS Sales, sum(NumberOfCalls) AS Calls FROM in_time GROUP BY ALL)
),
compared AS (
  SELECT r."Date", r.Id, r.Name, r.Surname, r.Bonus AS DueBonus,
         CAST(coalesce(round(CAST(Sales AS DECIMAL(28,2)) * CAST(0.10 AS DECIMAL(9,6)), 2)
                       + coalesce([550, 250, 100, 70, 30][p.Place], 0), 0) AS DECIMAL(28,2)) AS PaidBonus
  FROM report r LEFT JOIN paid p USING ("Date", Id, Name, Surname)
)
SELECT "Date", Id, Name, Surname, PaidBonus, DueBonus, DueBonus - PaidBonus AS Adjustment FROM compared WHERE DueBonus <> PaidBonus
