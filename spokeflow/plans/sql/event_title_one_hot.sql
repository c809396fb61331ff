-- uses: build_raw_features
SELECT startdate, list_transform(vocabulary, lambda title: coalesce(counts[title], 0)::BIGINT) AS title_counts, no_event
FROM (SELECT startdate, histogram(event_title) AS counts, max(event_title IS NULL)::INT AS no_event,
             (SELECT list_sort(list_distinct(list(event_title))) FROM build_raw_features) AS vocabulary
      FROM build_raw_features GROUP BY startdate)
