SELECT greatest(max(id), 0) AS cursor FROM alerts
