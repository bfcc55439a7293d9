-- uses: valued_entries
SELECT kind, id, date_event, column_num, site FROM valued_entries
