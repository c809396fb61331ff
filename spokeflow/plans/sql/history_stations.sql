-- uses: preprocess_net_balance
-- The keys of the stations with trips in the default period, as one list.
SELECT list(DISTINCT station) FROM preprocess_net_balance
