WITH orders AS (
  SELECT CAST(timezone('UTC', EventTime) AS DATE) AS "Date", Id, Name, Surname, OrderValue AS TotalSales, count(*) AS submitted
  FROM validated WHERE len(errors) = 0 GROUP BY ALL
),
messages AS (
  SELECT Day AS "Date", Id, Name, Surname, TotalSales, count(*) AS received FROM calls WHERE NumberOfCalls = 1 GROUP BY ALL
)
SELECT "Date", Id, Name, Surname, TotalSales, submitted, coalesce(received, 0) AS received, submitted - coalesce(received, 0) AS missing
FROM orders LEFT JOIN messages USING ("Date", Id, Name, Surname, TotalSales)
WHERE submitted > coalesce(received, 0)
