SELECT site_id, ts, CAST(pos AS BIGINT) AS pos, CAST(n AS BIGINT) AS n, split FROM @include(split_rows)@ AS s
