SELECT pnr_segments.*, od_orig, od_dest,
       coalesce(od_orig, orig_ap_cd) AS point_of_commencement,
       coalesce(od_dest, destn_ap_cd) AS point_of_finish
FROM pnr_segments JOIN delivered_journeys USING (pnrhash)
