SELECT Id, Name, Surname, CAST(sum(NumberOfCalls) AS BIGINT) AS NumberOfCalls,
       CAST(sum(TotalSales) AS DECIMAL(28,2)) AS TotalSales
FROM calls GROUP BY ALL
