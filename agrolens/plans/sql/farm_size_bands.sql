SELECT customer_id, farm_size_acres,
  CASE WHEN farm_size_acres < 2 THEN 'Smallholder (<2 acre)' WHEN farm_size_acres <= 5 THEN 'Medium (2-5 acre)'
       WHEN farm_size_acres > 5 THEN 'Large (>5 acre)' END AS customer_segment
FROM farmers
