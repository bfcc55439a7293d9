-- May at the current tariff, every other month at the one before.
-- uses: daily_figures
SELECT scope, service_date, tariff_period, COLUMNS('_trips$'),
       COLUMNS('_(km|cost|damage)$')::TEXT::DOUBLE
FROM daily_figures
WHERE scope != 'REST'
  AND (tariff_period = 'p20250401_20250630') = (strftime(service_date, '%Y-%m') = '2025-05')
