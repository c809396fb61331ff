-- uses: ingest_trip_files
SELECT * FROM ingest_trip_files
