WITH daily AS (
    SELECT orig_ap_cd, flight_day, count(DISTINCT pnrhash) AS bookings
    FROM dated_rows
    WHERE orig_ap_cd IS NOT NULL AND flight_day IS NOT NULL
    GROUP BY ALL
)
SELECT today.orig_ap_cd, today.flight_day AS flight_date, today.bookings,
       (sum(past.bookings) FILTER (today.flight_day - past.flight_day < 7))::BIGINT AS bookings_7d,
       sum(past.bookings)::BIGINT AS bookings_28d,
       coalesce(max(past.bookings) FILTER (today.flight_day - past.flight_day = 7), 0) AS bookings_week_before
FROM daily AS today
JOIN daily AS past ON past.orig_ap_cd = today.orig_ap_cd AND today.flight_day - past.flight_day BETWEEN 0 AND 27
GROUP BY ALL
