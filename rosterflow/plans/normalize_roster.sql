SELECT * FROM normalize_roster
