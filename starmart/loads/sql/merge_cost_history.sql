-- uses: repaired_periods
SELECT
    product_key, start_date, a.end_date, a.cost, a.end_date IS NULL AS is_current,
    CASE
        WHEN b.stage IS NULL THEN 'inserted'
        WHEN a.cost IS DISTINCT FROM b.cost OR a.end_date IS DISTINCT FROM b.end_date THEN 'updated'
        ELSE 'kept'
    END AS action
FROM (SELECT * FROM repaired_periods WHERE stage = 'after') a
LEFT JOIN (SELECT * FROM repaired_periods WHERE stage = 'before') b USING (product_key, start_date)
