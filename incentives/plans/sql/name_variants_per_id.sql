SELECT Id, count(DISTINCT (Name, Surname)) AS variants, count(*) AS records
FROM calls GROUP BY Id HAVING count(DISTINCT (Name, Surname)) >= 2
