SELECT "Date", Id, Name, Surname, NumberOfCalls, TotalSales, Commission FROM settled
