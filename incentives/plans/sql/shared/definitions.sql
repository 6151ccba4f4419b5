-- Decoded topic records.  Copies of a record (same topic, partition, offset)
-- are exact, so one stands for all.  Bytes are read as UTF-8; a value that is
-- not valid UTF-8 has each byte from 0x80 up replaced by U+FFFD.
WITH rec AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value, "timestamp"
  FROM call_messages
),
txt AS (
  SELECT topic, "partition", "offset", "timestamp",
         CASE WHEN value IS NULL THEN NULL
              ELSE coalesce(try(decode(value)),
                            replace(regexp_replace(CAST(value AS VARCHAR), '\\x[89A-F][0-9A-F]', chr(65533), 'g'),
                                    '\x5C', '\'))
         END AS text
  FROM rec
),
parsed AS (
  SELECT *, string_split(regexp_replace(text, ',+$', ''), ',') AS f FROM txt
),
typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN try_cast(f[4] AS INTEGER) END AS n,
         regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS amt
  FROM parsed
),
checked AS (
  SELECT *,
         CASE WHEN regexp_full_match(amt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?')
              THEN try_cast(regexp_replace(amt, '[dDfF]$', '') AS DECIMAL(18,2)) END AS sales
  FROM typed
),
judged AS (
  SELECT *,
         CASE WHEN text IS NULL OR len(f) <> 5 THEN 'field_count'
              WHEN n IS NULL THEN 'calls'
              WHEN sales IS NULL THEN 'sales' END AS reason
  FROM checked
),
calls AS (
  SELECT topic, "partition", "offset", f[1] AS Id, f[2] AS Name, f[3] AS Surname,
         n AS NumberOfCalls, sales AS TotalSales, "timestamp" AS EventTime,
         CAST(timezone('UTC', "timestamp") AS DATE) AS Day
  FROM judged WHERE reason IS NULL
),
daily AS (
  SELECT Day AS "Date", Id, Name, Surname,
         CAST(sum(NumberOfCalls) AS BIGINT) AS NumberOfCalls, CAST(sum(TotalSales) AS DECIMAL(28,2)) AS TotalSales
  FROM calls GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY "Date" ORDER BY TotalSales DESC, NumberOfCalls DESC, Id, Name, Surname)
            AS Place
  FROM daily
),
-- The standard policy: 10% commission, prizes 550, 250, 100, 70 and 30 for places 1 to 5.
settled AS (
  SELECT *,
         CAST(round(TotalSales * CAST(0.10 AS DECIMAL(9,6)), 2) AS DECIMAL(28,2)) AS Commission,
         CAST(CASE Place WHEN 1 THEN 550 WHEN 2 THEN 250 WHEN 3 THEN 100 WHEN 4 THEN 70 WHEN 5 THEN 30 ELSE 0 END
              AS DECIMAL(18,2)) AS Prize
  FROM ranked
),
report AS (
  SELECT Id, Name, Surname, NumberOfCalls, TotalSales, CAST(Commission + Prize AS DECIMAL(28,2)) AS Bonus,
         "Date", Place, Commission, Prize
  FROM settled
),
-- Order forms cleaned field by field; a field is null when it fails its rule.
cleaned AS (
  SELECT entry_id, EventTime,
         CASE WHEN regexp_full_match(x_id, '[A-Z]+') THEN x_id END AS Id,
         CASE WHEN regexp_full_match(x_name, '[A-Z][a-z]+') THEN x_name END AS Name,
         CASE WHEN regexp_full_match(x_surname, '[A-Z][a-z]+') THEN x_surname END AS Surname,
         CASE WHEN regexp_full_match(x_cname, '[A-Z][a-z]+') THEN x_cname END AS ClientName,
         CASE WHEN regexp_full_match(x_csurname, '[A-Z][a-z]+') THEN x_csurname END AS ClientSurname,
         CASE WHEN regexp_full_match(ClientEmail, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}') THEN ClientEmail
         END AS ClientEmail,
         CASE WHEN regexp_full_match(x_value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?')
                   AND regexp_matches(x_value, '^[+]?[0-9]*\.?[0-9]*[1-9]')
              THEN try_cast(regexp_replace(x_value, '[dDfF]$', '') AS DECIMAL(18,2)) END AS OrderValue
  FROM (
    SELECT *,
           -- trim U+0000..U+0020, upper-case ('ß' becomes 'SS'), drop ASCII punctuation
           regexp_replace(upper(replace(regexp_replace(Id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'ß', 'SS')),
                          '[[:punct:]]', '', 'g') AS x_id,
           regexp_replace(upper(substr(lower(regexp_replace(Name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')), 1, 1)) || substr(lower(regexp_replace(Name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')), 2), '[[:punct:]]', '', 'g') AS x_name,
           regexp_replace(upper(substr(lower(regexp_replace(Surname, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')), 1, 1)) || substr(lower(regexp_replace(Surname, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')), 2), '[[:punct:]]', '', 'g') AS x_surname,
           regexp_replace(upper(substr(lower(regexp_replace(ClientName, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')), 1, 1)) || substr(lower(regexp_replace(ClientName, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')), 2), '[[:punct:]]', '', 'g') AS x_cname,
           regexp_replace(upper(substr(lower(regexp_replace(ClientSurname, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')), 1, 1)) || substr(lower(regexp_replace(ClientSurname, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')), 2), '[[:punct:]]', '', 'g') AS x_csurname,
           regexp_replace(OrderValue, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS x_value
    FROM order_entries
  )
),
validated AS (
  SELECT *,
         list_filter(['Id', 'Name', 'Surname', 'ClientName', 'ClientSurname', 'ClientEmail', 'OrderValue'],
                     lambda x: CASE x WHEN 'Id' THEN Id IS NULL WHEN 'Name' THEN Name IS NULL
                                 WHEN 'Surname' THEN Surname IS NULL WHEN 'ClientName' THEN ClientName IS NULL
                                 WHEN 'ClientSurname' THEN ClientSurname IS NULL
                                 WHEN 'ClientEmail' THEN ClientEmail IS NULL
                                 ELSE OrderValue IS NULL END) AS errors
  FROM cleaned
),
logged AS (
  SELECT DISTINCT topic, "partition", "offset", arrived_at FROM message_arrivals
),
-- A record missing from the log counts as arriving with the logged one before it.
arrived AS (
  SELECT calls.*, coalesce(arrived_at, max(arrived_at) OVER (PARTITION BY topic, "partition" ORDER BY "offset")) AS seen_at
  FROM calls LEFT JOIN logged USING (topic, "partition", "offset")
),
days AS (SELECT DISTINCT Day FROM calls),
closings AS (
  SELECT days.Day, min(seen_at) AS closed_at FROM days JOIN arrived
    ON timezone('UTC', EventTime) >= days.Day + INTERVAL 1 DAY + INTERVAL 10 MINUTE
  GROUP BY ALL
)
