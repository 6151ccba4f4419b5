SELECT topic, "partition", "offset", value, "timestamp" FROM rec
