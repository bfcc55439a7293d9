-- The daily figures of the reported scopes at the current tariff, as exact numbers.
-- uses: daily_figures
SELECT * EXCLUDE (tariff_period)
FROM daily_figures
WHERE scope != 'REST' AND tariff_period = 'p20250401_20250630'
