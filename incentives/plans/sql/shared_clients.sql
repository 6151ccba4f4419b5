WITH known AS (SELECT DISTINCT Id, lower(ClientEmail) AS client FROM cleaned WHERE Id IS NOT NULL AND ClientEmail IS NOT NULL),
weighed AS (SELECT *, 1.0::DOUBLE / count(*) OVER (PARTITION BY client) AS weight FROM known),
totals AS (SELECT Id, sum(weight) AS total FROM weighed GROUP BY ALL)
SELECT a.Id AS IdA, b.Id AS IdB, count(*) AS SharedClients, sum(a.weight) / least(any_value(ta.total), any_value(tb.total)) AS Overlap
FROM weighed a JOIN weighed b ON a.client = b.client AND a.Id < b.Id JOIN totals ta ON ta.Id = a.Id JOIN totals tb ON tb.Id = b.Id
GROUP BY a.Id, b.Id
