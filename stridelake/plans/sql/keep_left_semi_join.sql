-- Accelerometer readings of everybody with a consenting record.
-- uses: normalize_key, consent_filter
SELECT * FROM normalize_key WHERE "user" IN (SELECT lower(trim(email, ' ')) FROM consent_filter)
