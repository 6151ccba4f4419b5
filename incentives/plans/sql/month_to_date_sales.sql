SELECT "Date", Id, Name, Surname, TotalSales,
       CAST(sum(TotalSales) OVER (PARTITION BY Id, Name, Surname, date_trunc('month', "Date") ORDER BY "Date"
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS MonthToDate
FROM daily
