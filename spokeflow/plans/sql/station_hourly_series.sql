-- uses: numbered_series
SELECT * EXCLUDE t FROM numbered_series
