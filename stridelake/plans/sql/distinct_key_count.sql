-- The number of normalised users, null counting as one.
-- uses: distinct_keys
SELECT count(*) AS users FROM distinct_keys
