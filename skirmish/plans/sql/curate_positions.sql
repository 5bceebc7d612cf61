SELECT * EXCLUDE (origin) FROM curated WHERE origin = 'bronze'
