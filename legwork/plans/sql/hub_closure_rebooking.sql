WITH flights AS (
    SELECT DISTINCT orig_ap_cd AS orig, destn_ap_cd AS dest, flight_day, km
    FROM measured_legs
    WHERE orig_ap_cd <> destn_ap_cd AND flight_day IS NOT NULL AND km > 0 AND isfinite(km)
), transfers AS (
    SELECT orig_ap_cd AS hub, previous_orig AS from_airport, destn_ap_cd AS to_airport,
           flight_day - wait_days::INTEGER AS flight_date, count(*) AS n
    FROM legs
    WHERE connects AND previous_orig <> orig_ap_cd AND destn_ap_cd <> orig_ap_cd AND previous_orig <> destn_ap_cd
    GROUP BY ALL
), first_flights AS (
    FROM transfers JOIN flights ON orig = from_airport AND flight_day = flight_date AND dest <> hub
), substitutes AS (
    SELECT hub, from_airport, to_airport, flight_date, 1 AS n_flights, km FROM first_flights WHERE dest = to_airport
    UNION ALL
    SELECT hub, from_airport, to_airport, flight_date, 2, a.km + b.km
    FROM (SELECT *, unnest([flight_date, flight_date + 1]) AS onward_day FROM first_flights) AS a
    JOIN flights AS b ON b.orig = a.dest AND b.dest = to_airport AND b.flight_day = onward_day
), best AS (
    SELECT hub, from_airport, to_airport, flight_date, n, min(n_flights) AS n_flights, min(km) AS km
    FROM transfers LEFT JOIN substitutes USING (hub, from_airport, to_airport, flight_date)
    GROUP BY ALL
)
SELECT hub, flight_date, sum(n)::BIGINT AS connections,
       sum(if(n_flights = 1, n, 0))::BIGINT AS nonstop,
       sum(if(n_flights = 2, n, 0))::BIGINT AS one_stop,
       sum(if(n_flights IS NULL, n, 0))::BIGINT AS stranded,
       sum(n * km) AS substitute_km
FROM best
GROUP BY ALL
