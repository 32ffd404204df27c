WITH carried AS (
    SELECT pnrhash, opt_aln_cd, count(*) OVER (PARTITION BY opt_aln_cd) AS bookings
    FROM (SELECT DISTINCT pnrhash, opt_aln_cd FROM pnr_segments WHERE opt_aln_cd IS NOT NULL)
)
SELECT a.opt_aln_cd AS carrier_a, b.opt_aln_cd AS carrier_b, count(*) AS shared_bookings,
       a.bookings AS bookings_a, b.bookings AS bookings_b,
       count(*) * (SELECT count(DISTINCT pnrhash) FROM carried) / (a.bookings * b.bookings) AS lift
FROM carried AS a JOIN carried AS b ON a.pnrhash = b.pnrhash AND a.opt_aln_cd < b.opt_aln_cd
GROUP BY carrier_a, carrier_b, bookings_a, bookings_b
