SELECT ts, device_a, device_b, if(ts % 2 = 0, faction_a, faction_b) AS winner_faction,
       if(ts % 2 = 0, faction_b, faction_a) AS loser_faction, latitude, longitude
FROM alerts
