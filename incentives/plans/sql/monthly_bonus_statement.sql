SELECT CAST(date_trunc('month', "Date") AS DATE) AS "Month", Id, Name, Surname, count(*) AS days,
       CAST(sum(NumberOfCalls) AS BIGINT) AS NumberOfCalls, CAST(sum(TotalSales) AS DECIMAL(28,2)) AS TotalSales,
       CAST(sum(Commission) AS DECIMAL(28,2)) AS Commission, CAST(sum(Prize) AS DECIMAL(28,2)) AS Prizes,
       CAST(sum(Bonus) AS DECIMAL(28,2)) AS Bonus, count(*) FILTER (WHERE Place <= 5) AS prize_days
FROM report GROUP BY ALL
