SELECT * FROM qa_raw_rows
