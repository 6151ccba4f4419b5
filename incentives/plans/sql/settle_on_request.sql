WITH per_request AS (
  SELECT r.request_id, r.settle_date AS "Date", c.Id, c.Name, c.Surname,
         CAST(sum(c.NumberOfCalls) AS BIGINT) AS NumberOfCalls, CAST(sum(c.TotalSales) AS DECIMAL(28,2)) AS TotalSales
  FROM settle_requests r JOIN calls c ON c.Day = r.settle_date AND c.EventTime <= r.requested_at
  GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY TotalSales DESC, NumberOfCalls DESC, Id, Name, Surname)
            AS Place
  FROM per_request
)
SELECT request_id, Id, Name, Surname, NumberOfCalls, TotalSales,
       CAST(round(TotalSales * CAST(0.10 AS DECIMAL(9,6)), 2)
            + CASE Place WHEN 1 THEN 550 WHEN 2 THEN 250 WHEN 3 THEN 100 WHEN 4 THEN 70 WHEN 5 THEN 30 ELSE 0 END
            AS DECIMAL(28,2)) AS Bonus,
       "Date"
FROM ranked
