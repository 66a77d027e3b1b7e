-- Raw ratings that were delivered within seven days after they were given.
SELECT *, make_timestamp(epoch_seconds * 1000000)::DATE AS rated_on
FROM raw_ratings
WHERE epoch_us(received_at) - epoch_seconds::HUGEINT * 1000000 BETWEEN 0 AND 7 * 86400 * 1000000::BIGINT
