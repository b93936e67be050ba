SELECT * FROM qa_conflicting_frequency
