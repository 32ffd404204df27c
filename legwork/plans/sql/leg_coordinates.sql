SELECT pnrhash, seg_seq_nbr, orig_ap_cd, destn_ap_cd, od_orig, od_dest,
       a.lat AS origin_lat, a.lon AS origin_lon, b.lat AS dest_lat, b.lon AS dest_lon,
       c.lat AS od_origin_lat, c.lon AS od_origin_lon, d.lat AS od_dest_lat, d.lon AS od_dest_lon
FROM journey_rows
LEFT JOIN positions AS a ON a.code = orig_ap_cd
LEFT JOIN positions AS b ON b.code = destn_ap_cd
LEFT JOIN positions AS c ON c.code = od_orig
LEFT JOIN positions AS d ON d.code = od_dest
