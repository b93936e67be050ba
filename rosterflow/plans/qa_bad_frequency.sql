SELECT * FROM qa_bad_frequency
