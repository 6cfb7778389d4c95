SELECT DATE '2003-01-01' + step::INTEGER AS full_date
FROM generate_series(0, DATE '2025-12-31' - DATE '2003-01-01') AS steps (step)
