WITH prizes AS (
  SELECT policy_id, Place AS PrizePlace, CAST(round(prize_pool * prize_shares[Place], 2) AS DECIMAL(18,2)) AS PolicyPrize
  FROM (SELECT *, generate_subscripts(prize_shares, 1) AS Place FROM bonus_policies WHERE len(prize_shares) > 0)
),
what_if AS (
  SELECT p.policy_id, r."Date", r.Id, r.Name, r.Surname, r.NumberOfCalls, r.TotalSales,
         CAST(round(r.TotalSales * p.commission_rate, 2) AS DECIMAL(28,2)) AS Commission,
         CAST(coalesce(z.PolicyPrize, 0) AS DECIMAL(18,2)) AS Prize
  FROM ranked r CROSS JOIN bonus_policies p
  LEFT JOIN prizes z ON z.policy_id = p.policy_id AND z.PrizePlace = r.Place
)
SELECT policy_id, count(DISTINCT "Date") AS days, CAST(sum(Commission) AS DECIMAL(28,2)) AS commission,
       CAST(sum(Prize) AS DECIMAL(28,2)) AS prizes, CAST(sum(Commission + Prize) AS DECIMAL(28,2)) AS bonus
FROM what_if GROUP BY policy_id
