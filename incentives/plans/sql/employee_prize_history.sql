SELECT Id, Name, Surname, count(*) AS prize_days, count(*) FILTER (WHERE Place = 1) AS first_places,
       CAST(min(Place) AS INTEGER) AS best_place, CAST(sum(Prize) AS DECIMAL(28,2)) AS prizes
FROM settled WHERE Place <= 5 GROUP BY ALL
