SELECT policy_id, CAST(Place AS INTEGER) AS Place,
       CAST(round(prize_pool * prize_shares[Place], 2) AS DECIMAL(18,2)) AS Prize
FROM (SELECT *, generate_subscripts(prize_shares, 1) AS Place FROM bonus_policies WHERE len(prize_shares) > 0)
