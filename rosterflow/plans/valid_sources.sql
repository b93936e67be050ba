SELECT * FROM valid_sources
