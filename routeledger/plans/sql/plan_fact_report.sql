-- uses: reported_figures
SELECT scope, service_date, COLUMNS('_trips$'), COLUMNS('_(km|cost|damage)$')::TEXT::DOUBLE
FROM reported_figures
