SELECT "Date", count(*) AS employees, CAST(sum(NumberOfCalls) AS BIGINT) AS calls,
       CAST(sum(TotalSales) AS DECIMAL(28,2)) AS sales, CAST(sum(Commission) AS DECIMAL(28,2)) AS commission,
       CAST(sum(Prize) AS DECIMAL(28,2)) AS prizes, CAST(sum(Bonus) AS DECIMAL(28,2)) AS bonus
FROM report GROUP BY "Date"
