SELECT topic, "partition", "offset", value, "timestamp", CAST(timezone('UTC', "timestamp") AS DATE) AS day FROM rec
