-- uses: scaled_features
SELECT * EXCLUDE (source, fitted_on) FROM scaled_features WHERE source = 'future' AND fitted_on = 'history'
