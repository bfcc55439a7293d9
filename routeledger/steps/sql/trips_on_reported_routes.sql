-- uses: trip_columns
SELECT * FROM trip_columns WHERE route IS DISTINCT FROM '557'
