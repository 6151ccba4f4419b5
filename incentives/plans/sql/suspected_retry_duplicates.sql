SELECT topic, "partition", "timestamp", value, count(*) AS records, min("offset") AS first_offset,
       max("offset") AS last_offset
FROM rec WHERE value IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
