SELECT * EXCLUDE (origin) FROM payloads WHERE origin = 'topic'
