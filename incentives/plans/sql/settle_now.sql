SELECT Id, Name, Surname, NumberOfCalls, TotalSales, Bonus, "Date" FROM report
WHERE "Date" = (SELECT CAST(timezone('UTC', max(EventTime)) AS DATE) FROM calls)
