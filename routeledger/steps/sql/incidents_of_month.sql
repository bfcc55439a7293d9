SELECT id, date_event, route, type_event, event
FROM forecast_incidents
WHERE strftime(date_event, '%m_%Y') = '04_2025'
