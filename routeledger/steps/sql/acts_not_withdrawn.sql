SELECT id, date_event, add_info, event
FROM confirmed_acts
WHERE add_info IS DISTINCT FROM 'Нарушение снято'
