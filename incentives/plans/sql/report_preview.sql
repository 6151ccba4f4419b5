SELECT CAST(row_number() OVER (ORDER BY "Date", Place) AS INTEGER) AS "Row", Id, Name, Surname, NumberOfCalls, TotalSales, Bonus, "Date"
FROM report ORDER BY "Date", Place LIMIT 20
