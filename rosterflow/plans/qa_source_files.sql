SELECT * FROM qa_source_files
