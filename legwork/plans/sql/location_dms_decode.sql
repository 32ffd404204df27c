SELECT ap_cd_val, latitude, longitude,
       a.degrees AS latitude_decimal, b.degrees AS longitude_decimal,
       a.magnitude AS latitude_unsigned, b.magnitude AS longitude_unsigned
FROM location_master
LEFT JOIN coordinates AS a ON a.dms = latitude
LEFT JOIN coordinates AS b ON b.dms = longitude
