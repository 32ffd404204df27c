SELECT DISTINCT change_id, rec_ts, pnrhash, seg_seq_nbr, change_ts
FROM pnr_segments JOIN segment_changes USING (pnrhash, seg_seq_nbr)
WHERE change_type = 'D' AND change_ts BETWEEN rec_ts AND rec_ts + INTERVAL 24 HOURS
