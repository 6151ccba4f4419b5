SELECT topic, "partition", "offset", text AS value, "timestamp", reason FROM judged WHERE reason IS NOT NULL
