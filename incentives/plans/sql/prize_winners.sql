SELECT "Date", CAST(Place AS INTEGER) AS Place, Id, Name, Surname, TotalSales, Prize FROM settled WHERE Place <= 5
