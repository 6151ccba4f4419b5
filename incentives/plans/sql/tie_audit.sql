SELECT u."Date", CAST(u.Place AS INTEGER) AS Place, u.Id, u.Name, u.Surname,
       l.Id AS runner_Id, l.Name AS runner_Name, l.Surname AS runner_Surname, u.TotalSales,
       CASE WHEN u.NumberOfCalls <> l.NumberOfCalls THEN 'calls' ELSE 'key' END AS decided_by
FROM ranked u JOIN ranked l ON l."Date" = u."Date" AND l.Place = u.Place + 1 AND l.TotalSales = u.TotalSales
WHERE u.Place <= 5
