SELECT * EXCLUDE (origin) FROM detected WHERE origin = 'recording'
