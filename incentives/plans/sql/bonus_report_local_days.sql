WITH daily AS (
  SELECT CAST(timezone('Europe/Berlin', EventTime) AS DATE) AS "Date", Id, Name, Surname,
         CAST(sum(NumberOfCalls) AS BIGINT) AS NumberOfCalls, CAST(sum(TotalSales) AS DECIMAL(28,2)) AS TotalSales
  FROM calls GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY "Date" ORDER BY TotalSales DESC, NumberOfCalls DESC, Id, Name, Surname)
            AS Place
  FROM daily
)
SELECT Id, Name, Surname, NumberOfCalls, TotalSales,
       CAST(round(TotalSales * CAST(0.10 AS DECIMAL(9,6)), 2)
            + CASE Place WHEN 1 THEN 550 WHEN 2 THEN 250 WHEN 3 THEN 100 WHEN 4 THEN 70 WHEN 5 THEN 30 ELSE 0 END
            AS DECIMAL(28,2)) AS Bonus,
       "Date"
FROM ranked
