SELECT topic, "partition", "offset", Id, Name, Surname, NumberOfCalls, TotalSales, EventTime, Day AS "Date",
       seen_at AS arrived_at, closed_at
FROM arrived JOIN closings USING (Day) WHERE seen_at > closed_at
