SELECT topic, "partition", "offset", count(*) AS copies
FROM call_messages GROUP BY ALL HAVING count(*) > 1
