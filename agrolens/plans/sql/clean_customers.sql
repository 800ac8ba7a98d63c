c_lookup AS (
  SELECT lower(district_name) AS k, min(district_name) AS ref_name, arg_min(division_name, district_id) AS ref_division
  FROM district_ref GROUP BY lower(district_name)
),
clean_customers AS (
  SELECT f.customer_id,
    coalesce(f.division_name, l.ref_division) AS division_name,
    coalesce(l.ref_name, array_to_string(list_transform(regexp_extract_all(trim(f.district_name, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '\p{L}+|\P{L}'),
                                                        lambda x: upper(x[1]) || lower(x[2:])), '')) AS district_name,
    f.farm_size_acres, f.crop_type, f.signup_date, f.acquisition_channel,
    f.division_name IS NULL AS division_missing
  FROM farmers f LEFT JOIN c_lookup l ON lower(trim(f.district_name, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = l.k
),
customer_dim AS (
  SELECT c.*,
    CASE WHEN c.farm_size_acres < 2 THEN 'Smallholder (<2 acre)' WHEN c.farm_size_acres <= 5 THEN 'Medium (2-5 acre)'
         WHEN c.farm_size_acres > 5 THEN 'Large (>5 acre)' END AS customer_segment,
    dp.district_id, dv.division_id
  FROM clean_customers c
  LEFT JOIN (SELECT district_name, division_name, min(district_id) AS district_id FROM district_ref GROUP BY 1, 2) dp
    ON c.district_name = dp.district_name AND c.division_name = dp.division_name
  LEFT JOIN (SELECT division_name, min(division_id) AS division_id FROM division_ref GROUP BY 1) dv
    ON c.division_name = dv.division_name
)
