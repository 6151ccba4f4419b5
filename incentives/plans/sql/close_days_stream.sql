SELECT Id, Name, Surname, NumberOfCalls, TotalSales, Bonus, "Date" FROM report
WHERE "Date" + INTERVAL 1 DAY <= (SELECT timezone('UTC', max(EventTime)) - INTERVAL 10 MINUTE FROM calls)
