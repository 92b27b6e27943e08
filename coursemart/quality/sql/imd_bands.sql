-- The ten accepted deprivation bands.
SELECT format('{}-{}%', low, low + 10) FROM range(0, 100, 10) AS deciles (low)
