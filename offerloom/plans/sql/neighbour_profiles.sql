SELECT n.*, sector AS neighbour_sector, annual_revenue_usd AS neighbour_revenue_usd
FROM ($similar_smes) n LEFT JOIN ($profiles) p ON p.sme_id = n.neighbour_id
WHERE rank <= 5
