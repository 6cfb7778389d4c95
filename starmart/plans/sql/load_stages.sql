-- Merges are stated at two moments: before their changes arrive, and after.
SELECT * FROM (VALUES ('before', DATE '2024-01-01'), ('after', DATE 'infinity')) AS stages (stage, cutoff)
