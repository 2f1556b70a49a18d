-- The five accelerometer readings that landed first.
-- uses: rename_column
SELECT * FROM rename_column
ORDER BY landed_at, "user" NULLS FIRST, "timestamp" NULLS FIRST, x NULLS FIRST, y NULLS FIRST, z NULLS FIRST
LIMIT 5
