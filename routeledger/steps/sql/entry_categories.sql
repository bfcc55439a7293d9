-- uses: valued_entries
SELECT kind, id, date_event, department, reason_event, category FROM valued_entries
