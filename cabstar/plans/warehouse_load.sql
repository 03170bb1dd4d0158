-- The fact rows that break none of the warehouse's rules, in its types.
SELECT * REPLACE (
  vendor_id::INT AS vendor_id,
  payment_type::DOUBLE AS payment_type,
  if(isfinite(trip_distance), trip_distance, NULL) AS trip_distance,
  if(isfinite(fare_amount), fare_amount, NULL) AS fare_amount,
  if(isfinite(extra), extra, NULL) AS extra,
  if(isfinite(mta_tax), mta_tax, NULL) AS mta_tax,
  if(isfinite(tip_amount), tip_amount, NULL) AS tip_amount,
  if(isfinite(tolls_amount), tolls_amount, NULL) AS tolls_amount,
  if(isfinite(improvement_surcharge), improvement_surcharge, NULL) AS improvement_surcharge,
  if(isfinite(total_amount), total_amount, NULL) AS total_amount,
  if(isfinite(congestion_surcharge), congestion_surcharge, NULL) AS congestion_surcharge,
  if(isfinite(airport_fee), airport_fee, NULL) AS airport_fee
)
FROM gold_trips g
WHERE NOT EXISTS (
    FROM gold_trips e
    WHERE e.trip_id = g.trip_id AND e.year * 12 + e.month < g.year * 12 + g.month)
  AND (pickup_location_id IS NULL OR pickup_location_id IN (SELECT locationid FROM zone_lookup))
  AND (dropoff_location_id IS NULL OR dropoff_location_id IN (SELECT locationid FROM zone_lookup))
  AND coalesce(vendor_id, 0) BETWEEN -2147483648 AND 2147483647
  AND coalesce(length(total_time_travel), 0) <= 20
