SELECT src_order, epoch_seconds,
       CASE WHEN epoch_seconds BETWEEN -9223372036 AND 9223372036
            THEN strftime(make_timestamp(epoch_seconds * 1000000), '%Y-%m-%dT%H:%M:%S') END AS rated_at
FROM raw_ratings
