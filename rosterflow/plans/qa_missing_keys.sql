SELECT * FROM qa_missing_keys
