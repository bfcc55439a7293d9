-- The counted trips that name a route.
-- uses: counted_trips
SELECT * FROM counted_trips WHERE route IS NOT NULL
