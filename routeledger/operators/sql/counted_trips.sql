-- The dated trips that are not on the excluded route.
-- uses: dated_trips
SELECT * FROM dated_trips WHERE service_date IS NOT NULL AND route IS DISTINCT FROM '557'
