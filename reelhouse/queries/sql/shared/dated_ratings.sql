-- Stored ratings with the date of their time, which is null unless the time is valid.
SELECT *,
       CASE WHEN regexp_full_match(rated_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN TRY_CAST(rated_at[:10] AS DATE) END AS rated_on
FROM stored_ratings
