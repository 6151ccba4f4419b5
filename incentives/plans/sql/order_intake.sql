SELECT entry_id, Id || ',' || Name || ',' || Surname || ',1,' || CAST(OrderValue AS VARCHAR) AS value,
       EventTime AS "timestamp"
FROM validated WHERE len(errors) = 0
