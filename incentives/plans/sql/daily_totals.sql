SELECT "Date", Id, Name, Surname, NumberOfCalls, TotalSales FROM daily
