SELECT * FROM alerts ORDER BY id
