WITH scanned AS (
  SELECT topic, "partition", "offset", "timestamp",
         max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ahead
  FROM rec
)
SELECT topic, "partition", "offset", "timestamp", epoch_us(ahead) - epoch_us("timestamp") AS lag_us
FROM scanned WHERE epoch_us(ahead) - epoch_us("timestamp") > 600000000
