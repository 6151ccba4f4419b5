SELECT topic, "partition", "offset",
       Id || ',' || Name || ',' || Surname || ',' || CAST(NumberOfCalls AS VARCHAR) || ',' || CAST(TotalSales AS VARCHAR)
       AS value,
       EventTime AS "timestamp"
FROM calls
