SELECT topic, "partition", "offset", Id, Name, Surname, NumberOfCalls, TotalSales, EventTime,
       CASE WHEN NOT regexp_full_match(Id, '[A-Z]+') THEN 'Id'
            WHEN NOT regexp_full_match(Name, '[A-Z][a-z]+') THEN 'Name'
            WHEN NOT regexp_full_match(Surname, '[A-Z][a-z]+') THEN 'Surname' END AS problem
FROM calls
WHERE NOT (regexp_full_match(Id, '[A-Z]+') AND regexp_full_match(Name, '[A-Z][a-z]+')
           AND regexp_full_match(Surname, '[A-Z][a-z]+'))
