SELECT * EXCLUDE (layer) FROM layer_runs WHERE layer = 'clean'
