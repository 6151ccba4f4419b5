WITH totals AS (
  SELECT Id, Name, Surname, CAST(sum(NumberOfCalls) AS BIGINT) AS NumberOfCalls,
         CAST(sum(TotalSales) AS DECIMAL(28,2)) AS TotalSales
  FROM calls GROUP BY ALL
),
board AS (
  SELECT CAST(row_number() OVER (ORDER BY TotalSales DESC, NumberOfCalls DESC, Id, Name, Surname) AS INTEGER)
         AS Position, Id, Name, Surname, NumberOfCalls, TotalSales
  FROM totals
)
SELECT * FROM board
