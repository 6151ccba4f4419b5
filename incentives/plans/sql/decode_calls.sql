SELECT topic, "partition", "offset", Id, Name, Surname, NumberOfCalls, TotalSales, EventTime FROM calls
