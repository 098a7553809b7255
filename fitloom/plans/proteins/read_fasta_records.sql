WITH
-- include: proteins/_fasta.sql
SELECT * EXCLUDE (fetched_at, mismatch) FROM fasta_records
