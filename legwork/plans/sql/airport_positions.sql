SELECT code AS ap_cd_val, lat AS latitude_decimal, lon AS longitude_decimal, usable_rows FROM positions
