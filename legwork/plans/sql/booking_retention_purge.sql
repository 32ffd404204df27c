WITH booked AS (
    SELECT 'pnr_segments' AS table_name, pnrhash, flight_day, rec_ts AS written FROM dated_rows
    UNION ALL
    SELECT 'segment_changes', pnrhash,
           CASE WHEN regexp_full_match(fl_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND fl_dt >= '0001'
                THEN try_cast(fl_dt AS DATE) END,
           change_ts
    FROM segment_changes
), fates AS (
    SELECT pnrhash,
           coalesce(max(greatest(flight_day, (written AT TIME ZONE 'UTC')::DATE)) < DATE '2023-07-01', false) AS erased
    FROM booked
    GROUP BY pnrhash
), stored_rows AS (
    SELECT table_name, pnrhash, flight_day FROM booked
    UNION ALL
    SELECT 'true_od_report', PNR, (PNRCreateDate AT TIME ZONE 'UTC')::DATE FROM report
)
SELECT table_name, coalesce(strftime(flight_day, '%Y-%m'), 'undated') AS flight_month,
       count(*) FILTER (erased) AS rows_erased,
       count(*) FILTER (NOT erased) AS rows_kept,
       count(DISTINCT pnrhash) FILTER (erased) AS bookings_erased,
       count(DISTINCT pnrhash) FILTER (NOT erased) AS bookings_kept
FROM stored_rows JOIN fates USING (pnrhash)
GROUP BY ALL
