WITH monthly AS (
    SELECT true_od, date_trunc('month', flight_day) AS month_start, count(*) AS leg_rows,
           count(*) FILTER (opt_aln_cd = 'EY') AS online_rows, count(DISTINCT PNR) AS bookings,
           avg(true_od_distance) AS mean_km
    FROM judged_rows
    WHERE true_od IS NOT NULL AND flight_day IS NOT NULL
    GROUP BY ALL
)
SELECT later.true_od, strftime(later.month_start, '%Y-%m') AS flight_month, later.leg_rows, later.online_rows,
       later.bookings, later.mean_km, coalesce(earlier.bookings, 0) AS bookings_year_before
FROM monthly AS later
LEFT JOIN monthly AS earlier
    ON earlier.true_od = later.true_od AND earlier.month_start + INTERVAL 12 MONTHS = later.month_start
