-- uses: valued_entries
SELECT kind, id, date_event, event, responsible_department, department FROM valued_entries
