SELECT * FROM qa_duplicate_rows
