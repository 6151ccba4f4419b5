SELECT "Date", Id, Name, Surname, NumberOfCalls, TotalSales, CAST(Place AS INTEGER) AS Place FROM ranked
