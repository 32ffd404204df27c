SELECT orig AS airport_origin_code, dest AS airport_destination_code, km AS distance_in_km, revision_id
FROM revised
