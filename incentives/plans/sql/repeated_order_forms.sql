-- Forms of equal content (raw text, null equal to null), in time order.
WITH steps AS (
  SELECT entry_id, EventTime,
         lag(EventTime) OVER w AS prev_time,
         row_number() OVER w AS seq,
         Id, Name, Surname, ClientName, ClientSurname, ClientEmail, Description, OrderValue
  FROM order_entries
  WINDOW w AS (PARTITION BY Id, Name, Surname, ClientName, ClientSurname, ClientEmail, Description, OrderValue
               ORDER BY EventTime, entry_id)
),
marked AS (
  SELECT *, prev_time IS NULL OR epoch_us(EventTime) - epoch_us(prev_time) > 10000000 AS is_start
  FROM steps
),
runs AS (
  SELECT *, max(CASE WHEN is_start THEN seq END) OVER (
              PARTITION BY Id, Name, Surname, ClientName, ClientSurname, ClientEmail, Description, OrderValue
              ORDER BY EventTime, entry_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS start_seq
  FROM marked
)
SELECT r.entry_id, s.entry_id AS first_entry_id, epoch_us(r.EventTime) - epoch_us(r.prev_time) AS gap_us
FROM runs r JOIN runs s
  ON s.seq = r.start_seq
 AND s.Id IS NOT DISTINCT FROM r.Id AND s.Name IS NOT DISTINCT FROM r.Name
 AND s.Surname IS NOT DISTINCT FROM r.Surname AND s.ClientName IS NOT DISTINCT FROM r.ClientName
 AND s.ClientSurname IS NOT DISTINCT FROM r.ClientSurname AND s.ClientEmail IS NOT DISTINCT FROM r.ClientEmail
 AND s.Description IS NOT DISTINCT FROM r.Description AND s.OrderValue IS NOT DISTINCT FROM r.OrderValue
WHERE NOT r.is_start
