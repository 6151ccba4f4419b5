SELECT entry_id, Id, Name, Surname, 1 AS NumberOfCalls, OrderValue AS TotalSales, EventTime
FROM validated WHERE len(errors) = 0
