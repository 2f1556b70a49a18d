-- The normalised users of the accelerometer feed.
-- uses: normalize_key
SELECT DISTINCT "user" FROM normalize_key
