WITH
-- include: proteins/_pages.sql
SELECT * EXCLUDE (mismatch) FROM json_records
