SELECT Id, Name, Surname, NumberOfCalls, TotalSales, Bonus, "Date" FROM report
