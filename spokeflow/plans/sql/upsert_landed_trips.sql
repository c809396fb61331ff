-- uses: canonical_trips
WITH changes AS (
    SELECT trips.* EXCLUDE (line_id, file_id) FROM canonical_trips trips JOIN trip_files USING (file_id)
    WHERE rental_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY landed_at DESC, line_id DESC) = 1
)
SELECT *, 'kept' AS outcome FROM rentals WHERE rental_id NOT IN (SELECT rental_id FROM changes)
UNION ALL BY NAME
SELECT *, if(rental_id IN (SELECT rental_id FROM rentals), 'updated', 'inserted') AS outcome FROM changes
