WITH per_day AS (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, topic, "partition",
         count(*) AS records, count(*) FILTER (WHERE reason IS NOT NULL) AS rejected
  FROM judged GROUP BY ALL
)
SELECT *, CAST(rejected AS DOUBLE) / records AS rejected_share FROM per_day
