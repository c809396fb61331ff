-- uses: append_trip_batches
SELECT startdate, startstation, endstation, sum(nooftrips)::BIGINT AS nooftrips FROM append_trip_batches GROUP BY ALL
