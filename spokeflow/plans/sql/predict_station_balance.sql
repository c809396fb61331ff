-- uses: latest_models
SELECT station, step, date_trunc('hour', trained_to) + to_hours(step) AS startdate,
       base_level + season[(step - 1) % len(season) + 1] AS forecast
FROM (SELECT *, unnest(range(1, 3985))::INT AS step FROM latest_models JOIN model_files USING (file_path)
      WHERE trained_to IS NOT NULL AND isfinite(base_level) AND len(season) > 0
        AND len(list_filter(season, lambda slot: isfinite(slot))) = len(season))
