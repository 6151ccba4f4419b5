WITH trend AS (
  SELECT "Date", Id, Name, Surname, TotalSales, CAST(Place AS INTEGER) AS Place,
         lag("Date") OVER w AS PreviousDate, lag(TotalSales) OVER w AS PreviousSales,
         CAST(lag(Place) OVER w AS INTEGER) AS PreviousPlace
  FROM ranked
  WINDOW w AS (PARTITION BY Id, Name, Surname ORDER BY "Date")
)
SELECT *, CAST(TotalSales - PreviousSales AS DECIMAL(28,2)) AS SalesChange,
       CAST(PreviousPlace - Place AS INTEGER) AS PlaceChange
FROM trend
