-- Terms that the other statements build on. Each statement is run with this clause in front of it.
WITH RECURSIVE
coordinates AS (
    SELECT dms,
           parts[1]::DOUBLE + parts[2]::DOUBLE / 60 + parts[3]::DOUBLE / 3600 AS magnitude,
           CASE WHEN regexp_matches(dms, '[SWsw]$') THEN -magnitude ELSE magnitude END AS degrees
    FROM (
        SELECT dms, regexp_extract_all(dms, '[0-9]+') AS parts
        FROM (SELECT latitude AS dms FROM location_master UNION SELECT longitude FROM location_master)
        WHERE regexp_full_match(dms, '[0-9]+\.[0-9]+\.[0-9]+[A-Za-z]*')
    )
),
usable_revisions AS (
    SELECT revision_id, airport_origin_code AS orig, airport_destination_code AS dest, distance_in_km AS km, valid_from
    FROM distance_revisions
    WHERE orig IS NOT NULL AND dest IS NOT NULL AND valid_from IS NOT NULL
),
published AS (
    SELECT airport_origin_code AS orig, airport_destination_code AS dest, min(distance_in_km) AS km
    FROM distance_master
    WHERE orig IS NOT NULL AND dest IS NOT NULL
    GROUP BY ALL
),
revised AS (
    SELECT orig, dest, CASE WHEN revision_id IS NULL THEN published.km ELSE newest.km END AS km, revision_id
    FROM published
    FULL JOIN (
        SELECT * FROM usable_revisions
        QUALIFY row_number() OVER (PARTITION BY orig, dest ORDER BY valid_from DESC, revision_id DESC) = 1
    ) AS newest USING (orig, dest)
    WHERE revision_id IS NULL OR newest.km IS NOT NULL
),
-- Positions and great circles, both with and without the sign of the hemisphere.
positions_by_sign AS (
    SELECT is_signed, ap_cd_val AS code,
           if(is_signed, a.degrees, a.magnitude) AS lat,
           if(is_signed, b.degrees, b.magnitude) AS lon,
           count(*) OVER (PARTITION BY is_signed, code) AS usable_rows
    FROM (SELECT *, unnest([true, false]) AS is_signed FROM location_master)
    JOIN coordinates AS a ON a.dms = latitude
    JOIN coordinates AS b ON b.dms = longitude
    WHERE code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY is_signed, code ORDER BY lat, lon) = 1
),
great_circles_by_sign AS (
    SELECT is_signed, orig, dest, 2 * 6371 * atan2(sqrt(h), sqrt(1 - h)) AS km
    FROM (
        SELECT is_signed, a.code AS orig, b.code AS dest,
               least(1, greatest(0,
                   sin(radians(b.lat - a.lat) / 2) ** 2
                   + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2)) AS h
        FROM positions_by_sign AS a JOIN positions_by_sign AS b USING (is_signed)
    )
),
positions AS (SELECT * EXCLUDE (is_signed) FROM positions_by_sign WHERE is_signed),
great_circles AS (SELECT * EXCLUDE (is_signed) FROM great_circles_by_sign WHERE is_signed),
pair_km AS (
    SELECT orig, dest, coalesce(published.km, great_circles.km) AS km,
           CASE WHEN published.km IS NOT NULL THEN 'master'
                WHEN great_circles.km IS NOT NULL THEN 'great_circle' END AS source
    FROM published FULL JOIN great_circles USING (orig, dest)
),
unsigned_pair_km AS (
    SELECT orig, dest, coalesce(published.km, computed.km) AS km
    FROM published FULL JOIN (FROM great_circles_by_sign WHERE NOT is_signed) AS computed USING (orig, dest)
),
dated_rows AS (
    SELECT *,
           CASE WHEN regexp_full_match(fl_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND fl_dt >= '0001'
                THEN try_cast(fl_dt AS DATE) END AS flight_day
    FROM pnr_segments
),
-- Journeys as delivered: all rows count.
placed_rows AS (
    SELECT *, row_number() OVER (
        PARTITION BY pnrhash
        ORDER BY seg_seq_nbr, orig_ap_cd NULLS FIRST, destn_ap_cd NULLS FIRST, opt_aln_cd NULLS FIRST) AS place
    FROM dated_rows
),
delivered_journeys AS (
    SELECT pnrhash, count(*) AS n_rows, min(flight_day) AS first_day,
           first(orig_ap_cd ORDER BY place) AS od_orig,
           last(destn_ap_cd ORDER BY place) AS od_dest,
           string_agg(opt_aln_cd || ' ' || destn_ap_cd, ' ' ORDER BY place) AS stops
    FROM placed_rows
    GROUP BY pnrhash
),
markets AS (
    SELECT od_orig, od_dest, count(*) AS journeys FROM delivered_journeys WHERE od_orig <> od_dest GROUP BY ALL
),
journey_rows AS (SELECT * FROM dated_rows JOIN delivered_journeys USING (pnrhash)),
measured_rows AS (
    SELECT r.*,
           leg.km AS segment_distance, coalesce(leg.source, 'none') AS segment_source,
           od.km AS od_distance, coalesce(od.source, 'none') AS od_source,
           sum(leg.km) OVER (PARTITION BY pnrhash ORDER BY seg_seq_nbr) AS running_km,
           sum(leg.km) OVER (PARTITION BY pnrhash) AS journey_km,
           listed.orig IS NOT NULL AS is_break,
           count(listed.orig) OVER (PARTITION BY pnrhash) AS is_break_sum
    FROM journey_rows AS r
    LEFT JOIN pair_km AS leg ON leg.orig = orig_ap_cd AND leg.dest = destn_ap_cd
    LEFT JOIN pair_km AS od ON od.orig = od_orig AND od.dest = od_dest
    LEFT JOIN (SELECT DISTINCT orig, dest FROM backtrack_master) AS listed
        ON listed.orig = orig_ap_cd AND listed.dest = destn_ap_cd
),
judged_rows AS (
    SELECT *,
           CASE WHEN is_break_sum > 0 THEN true ELSE od_distance > running_km END AS use_od,
           if(use_od, od_orig, orig_ap_cd) AS true_orig,
           if(use_od, od_dest, destn_ap_cd) AS true_dest,
           if(use_od, od_distance, segment_distance) AS true_od_distance,
           pnrhash || '-' || fl_dt || '-' || seg_seq_nbr || '-' || opt_aln_cd AS id,
           flight_day::TIMESTAMP AT TIME ZONE 'UTC' AS PNRCreateDate,
           opt_aln_cd AS IssueAirlineCode,
           pnrhash AS PNR,
           seg_seq_nbr AS SegSequenceNumber,
           true_orig || '-' || true_dest AS true_od,
           od_orig || '-' || od_dest AS online_od_itinerary,
           od_orig || coalesce(stops, '') AS journey_operating,
           coalesce(od_orig, orig_ap_cd) AS point_of_commencement,
           coalesce(od_dest, destn_ap_cd) AS point_of_finish
    FROM measured_rows
),
report AS (
    SELECT id, PNRCreateDate, IssueAirlineCode, PNR, SegSequenceNumber, true_od,
           if(opt_aln_cd = 'EY', true_od, NULL) AS online_od,
           online_od_itinerary,
           if(opt_aln_cd = 'EY', od_distance, NULL) AS online_od_distance,
           journey_operating, point_of_commencement, point_of_finish, true_od_distance
    FROM judged_rows
),
literally_judged_rows AS (
    SELECT r.*, orig_ap_cd || '-' || destn_ap_cd AS literal_od, od.km AS literal_od_km,
           if(is_break_sum > 0 OR od.km > sum(leg.km) OVER (PARTITION BY pnrhash ORDER BY seg_seq_nbr),
              od.km, leg.km) AS literal_distance
    FROM judged_rows AS r
    LEFT JOIN unsigned_pair_km AS leg ON leg.orig = orig_ap_cd AND leg.dest = destn_ap_cd
    LEFT JOIN unsigned_pair_km AS od ON od.orig = od_orig AND od.dest = od_dest
),
-- Journeys as they will be flown: one current row per sequence number.
current_rows AS (
    SELECT *, count(*) OVER (PARTITION BY pnrhash, seg_seq_nbr) AS n_rows
    FROM dated_rows
    QUALIFY row_number() OVER (
        PARTITION BY pnrhash, seg_seq_nbr
        ORDER BY rec_ts DESC NULLS LAST, orig_ap_cd DESC NULLS LAST, destn_ap_cd DESC NULLS LAST,
                 opt_aln_cd DESC NULLS LAST, fl_dt DESC NULLS LAST, remarks DESC NULLS LAST) = 1
),
legs AS (
    SELECT * EXCLUDE (remarks, n_rows),
           row_number() OVER journey AS leg_no,
           lag(orig_ap_cd) OVER journey AS previous_orig,
           lag(destn_ap_cd) OVER journey AS previous_dest,
           lag(opt_aln_cd) OVER journey AS previous_carrier,
           flight_day - lag(flight_day) OVER journey AS wait_days,
           coalesce(orig_ap_cd = previous_dest AND wait_days IN (0, 1), false) AS connects
    FROM current_rows
    WINDOW journey AS (PARTITION BY pnrhash ORDER BY seg_seq_nbr)
),
measured_legs AS (
    SELECT legs.*, km FROM legs LEFT JOIN pair_km ON orig = orig_ap_cd AND dest = destn_ap_cd
),
current_journeys AS (
    SELECT pnrhash, count(*) AS n_legs,
           first(orig_ap_cd ORDER BY leg_no) AS od_orig,
           last(destn_ap_cd ORDER BY leg_no) AS od_dest
    FROM legs
    GROUP BY pnrhash
),
last_changes AS (
    SELECT * FROM segment_changes
    WHERE change_type IN ('I', 'U', 'D')
    QUALIFY row_number() OVER (PARTITION BY pnrhash, seg_seq_nbr ORDER BY change_ts DESC, change_id DESC) = 1
),
merged_rows AS (
    SELECT pnrhash, seg_seq_nbr, orig_ap_cd, destn_ap_cd, opt_aln_cd, fl_dt, NULL::BIGINT AS change_id
    FROM pnr_segments ANTI JOIN last_changes USING (pnrhash, seg_seq_nbr)
    UNION ALL
    SELECT pnrhash, seg_seq_nbr, orig_ap_cd, destn_ap_cd, opt_aln_cd, fl_dt, change_id
    FROM last_changes
    WHERE change_type <> 'D'
)
