SELECT * EXCLUDE (origin, violation) FROM detected WHERE origin = 'recording'
