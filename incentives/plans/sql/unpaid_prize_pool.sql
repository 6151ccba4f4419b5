SELECT "Date", count(*) AS employees,
       CAST(CASE least(count(*), 5) WHEN 1 THEN 550 WHEN 2 THEN 800 WHEN 3 THEN 900 WHEN 4 THEN 970 ELSE 1000 END
            AS DECIMAL(18,2)) AS paid,
       CAST(1000 - CASE least(count(*), 5) WHEN 1 THEN 550 WHEN 2 THEN 800 WHEN 3 THEN 900 WHEN 4 THEN 970 ELSE 1000 END
            AS DECIMAL(18,2)) AS unpaid
FROM daily GROUP BY "Date"
