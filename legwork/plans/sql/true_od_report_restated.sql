WITH distance_master (airport_origin_code, airport_destination_code, distance_in_km) AS (
    SELECT orig, dest, km FROM revised
)
FROM ({shared_terms} FROM report)
