SELECT unnest(generate_series(DATE '2024-11-25', DATE '2025-01-15', INTERVAL 1 DAY))::DATE AS dt
