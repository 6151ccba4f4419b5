SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, reason, count(*) AS records
FROM judged WHERE reason IS NOT NULL GROUP BY ALL
