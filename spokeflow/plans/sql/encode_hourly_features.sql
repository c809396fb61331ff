-- uses: scaled_features
SELECT * EXCLUDE (source, fitted_on) FROM scaled_features
WHERE source = 'past' AND fitted_on = 'history' AND startdate <= '2023-06-19'
